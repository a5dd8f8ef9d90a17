SELECT product_uid, tokens, len(tokens)::INTEGER AS token_count
FROM product_descriptions JOIN text_tokens ON text_id = sha256(coalesce(product_description, ''))
