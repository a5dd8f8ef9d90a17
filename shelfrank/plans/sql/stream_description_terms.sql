SELECT product_uid, bucket, sum(term_count)::BIGINT AS term_count, update_id
FROM merge_description_updates
JOIN text_buckets ON text_id = sha256(coalesce(product_description, ''))
WHERE product_uid IS NOT NULL
GROUP BY product_uid, bucket, update_id
