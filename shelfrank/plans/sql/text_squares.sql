-- The sum of the squared weights of each distinct text of a field.
SELECT pair_set, field, text_id, copies, n_rows, count(bucket) AS n_buckets,
       coalesce(sum(weight * weight ORDER BY bucket), 0) AS square
FROM field_texts LEFT JOIN text_weights USING (pair_set, field, text_id)
GROUP BY pair_set, field, text_id, copies, n_rows
