SELECT field, text_id, bucket, term_count, weight
FROM text_weights
WHERE pair_set = 'train'
