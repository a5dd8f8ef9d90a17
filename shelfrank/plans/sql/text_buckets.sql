-- How many terms each distinct text has in each bucket.
SELECT text_id, bucket, count(*) AS term_count
FROM kept_tokens JOIN token_stems USING (token) JOIN stem_buckets USING (stem)
GROUP BY text_id, bucket
