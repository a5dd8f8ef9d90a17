SELECT id, product_uid, len(pieces)::INTEGER AS pieces, title_hits, description_hits,
       attributes_hits
FROM pair_hits
WHERE pair_set = 'test'
