-- The enriched pairs with the pieces of their query, and how many of those each text contains.
SELECT *,
       len([p FOR p IN pieces IF contains(product_title, p)])::INTEGER AS title_hits,
       len([p FOR p IN pieces IF contains(product_description, p)])::INTEGER AS description_hits,
       len([p FOR p IN pieces IF contains(product_attributes, p)])::INTEGER AS attributes_hits
FROM (
    SELECT *, CASE WHEN regexp_full_match(search_term, ' +') THEN []
                   ELSE string_split(rtrim(search_term, ' '), ' ') END AS pieces
    FROM enrich_pairs
)
