SELECT product_uid, product_description, NULL::BIGINT AS update_id
FROM product_descriptions ANTI JOIN description_updates USING (product_uid)
UNION ALL
SELECT product_uid, product_description, update_id
FROM description_updates
WHERE product_uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_uid ORDER BY changed_at DESC, update_id DESC) = 1
    AND NOT is_removed
