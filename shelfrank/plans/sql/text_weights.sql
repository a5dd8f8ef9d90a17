-- The TF-IDF vector of each distinct text of a field, with the IDF of its own pair set.
SELECT pair_set, field, text_id, bucket, term_count, term_count * idf AS weight
FROM field_texts JOIN text_buckets USING (text_id) JOIN fit_idf USING (pair_set, field, bucket)
