SELECT pair_set, field, bucket, n_rows, sum(copies)::BIGINT AS doc_freq,
       ln((n_rows + 1) / (doc_freq + 1)) AS idf
FROM field_texts JOIN text_buckets USING (text_id)
GROUP BY pair_set, field, bucket, n_rows
