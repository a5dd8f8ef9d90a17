WITH stemmed AS (
    SELECT text_id, list(stem ORDER BY place) AS stems
    FROM kept_tokens JOIN token_stems USING (token)
    GROUP BY text_id
)
SELECT product_uid, coalesce(stems, []) AS terms
FROM product_descriptions LEFT JOIN stemmed ON text_id = sha256(coalesce(product_description, ''))
