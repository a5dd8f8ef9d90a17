WITH described AS (SELECT product_uid, count(*) AS n FROM product_descriptions GROUP BY ALL),
valued AS (SELECT DISTINCT product_uid FROM product_attributes WHERE value IS NOT NULL)
SELECT pair_set,
       count(*) AS pair_rows,
       count(DISTINCT id) AS pair_ids,
       count(DISTINCT p.product_uid) AS products,
       count(*) FILTER (p.product_uid IS NULL) AS null_product,
       count(*) FILTER (d.n IS NULL) AS no_description,
       count(*) FILTER (d.n > 1) AS several_descriptions,
       count(*) FILTER (v.product_uid IS NULL) AS no_attributes,
       sum(coalesce(d.n, 1))::BIGINT AS joined_rows
FROM all_pairs p
LEFT JOIN described d ON d.product_uid = p.product_uid
LEFT JOIN valued v ON v.product_uid = p.product_uid
GROUP BY pair_set
