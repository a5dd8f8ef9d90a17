SELECT id, field, dot, qq, dd, cosine, euclidean, tanimoto
FROM compared_texts JOIN text_similarities USING (pair_set, query_id, field, text_id)
WHERE pair_set = 'train'
