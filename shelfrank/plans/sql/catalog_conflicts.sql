WITH titled AS (
    SELECT product_uid, sum(n)::BIGINT AS pair_rows, count(product_title) AS titles,
           any_value(product_title ORDER BY n DESC, product_title) AS usual_title
    FROM (SELECT product_uid, product_title, count(*) AS n FROM all_pairs GROUP BY ALL)
    GROUP BY product_uid
),
described AS (
    SELECT product_uid, count(*) AS n_rows, count(DISTINCT product_description) AS n_texts
    FROM product_descriptions
    GROUP BY product_uid
)
SELECT product_uid, coalesce(t.pair_rows, 0) AS pair_rows, coalesce(t.titles, 0) AS titles,
       usual_title, coalesce(n_rows, 0) AS description_rows, coalesce(n_texts, 0) AS descriptions
FROM titled t FULL JOIN described USING (product_uid)
WHERE product_uid IS NOT NULL AND (t.titles > 1 OR n_rows > 1)
