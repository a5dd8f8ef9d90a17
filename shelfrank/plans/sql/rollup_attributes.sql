SELECT product_uid,
       coalesce(string_agg(value, ' ' ORDER BY value), '') AS product_attributes,
       count(value) AS value_count
FROM product_attributes
WHERE product_uid IS NOT NULL
GROUP BY product_uid
