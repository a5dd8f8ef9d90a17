-- Three rows per enriched pair: its query beside the text of each product field.
SELECT pair_set, id, sha256(search_term) AS query_id,
       unnest(['title', 'description', 'attributes']) AS field,
       sha256(unnest([product_title, product_description, product_attributes])) AS text_id
FROM enrich_pairs
