SELECT product_uid, bucket, term_count
FROM rollup_attributes a JOIN text_buckets ON text_id = sha256(a.product_attributes)
