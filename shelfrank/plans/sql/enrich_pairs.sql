SELECT p.pair_set, p.id, p.product_uid,
       coalesce(p.product_title, '') AS product_title,
       coalesce(p.search_term, '') AS search_term,
       coalesce(a.product_attributes, '') AS product_attributes,
       coalesce(d.product_description, '') AS product_description,
       l.relevance
FROM all_pairs p
LEFT JOIN (SELECT DISTINCT 'train' AS pair_set, id, relevance FROM parse_labels) l
       ON l.pair_set = p.pair_set AND l.id = p.id
LEFT JOIN rollup_attributes a ON a.product_uid = p.product_uid
LEFT JOIN product_descriptions d ON d.product_uid = p.product_uid
WHERE p.pair_set = 'test' OR l.relevance IS NOT NULL
