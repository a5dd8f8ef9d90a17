SELECT text AS search_term, 20000 AS size, count(*) FILTER (weight > 0)::INTEGER AS non_zero,
       coalesce(sum(weight), 0) AS weight_sum,
       coalesce(first(bucket ORDER BY weight DESC, bucket) FILTER (weight > 0), 0) AS top_position
FROM field_texts LEFT JOIN text_weights USING (pair_set, field, text_id)
WHERE pair_set = 'train' AND field = 'query'
GROUP BY text
