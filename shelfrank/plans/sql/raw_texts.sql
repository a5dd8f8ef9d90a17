-- Every non-null text of the input tables, with its field.
SELECT field, text, sha256(text) AS text_id
FROM (
    SELECT 'query' AS field, search_term AS text FROM all_pairs
    UNION ALL SELECT 'title', product_title FROM all_pairs
    UNION ALL SELECT 'attributes', value FROM product_attributes
    UNION ALL SELECT 'description', product_description FROM product_descriptions
)
WHERE text IS NOT NULL
