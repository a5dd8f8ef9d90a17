-- The distinct texts of each field of the enriched pairs, and how many rows have each.
SELECT pair_set, field, text, sha256(text) AS text_id, count(*) AS copies,
       sum(count(*)) OVER (PARTITION BY pair_set, field)::BIGINT AS n_rows
FROM (
    SELECT pair_set, unnest(['query', 'title', 'description', 'attributes']) AS field,
           unnest([search_term, product_title, product_description, product_attributes]) AS text
    FROM enrich_pairs
)
GROUP BY pair_set, field, text
