-- The twelve features of every enriched pair, with the IDF of its own pair set.
SELECT p.pair_set, id, product_uid, relevance,
       t.cosine AS title_cosine, t.euclidean AS title_euclidean, t.tanimoto AS title_tanimoto,
       d.cosine AS description_cosine, d.euclidean AS description_euclidean,
       d.tanimoto AS description_tanimoto,
       a.cosine AS attributes_cosine, a.euclidean AS attributes_euclidean,
       a.tanimoto AS attributes_tanimoto,
       title_hits, description_hits, attributes_hits
FROM pair_hits p
JOIN text_similarities t ON t.pair_set = p.pair_set AND t.query_id = sha256(search_term)
                        AND t.field = 'title' AND t.text_id = sha256(product_title)
JOIN text_similarities d ON d.pair_set = p.pair_set AND d.query_id = sha256(search_term)
                        AND d.field = 'description' AND d.text_id = sha256(product_description)
JOIN text_similarities a ON a.pair_set = p.pair_set AND a.query_id = sha256(search_term)
                        AND a.field = 'attributes' AND a.text_id = sha256(product_attributes)
