WITH kept AS (
    SELECT text_id, tokens, coalesce(list(token ORDER BY place) FILTER (place > 0), []) AS rest
    FROM text_tokens LEFT JOIN kept_tokens USING (text_id)
    GROUP BY text_id, tokens
)
SELECT id, q.rest AS query_tokens, t.rest AS title_tokens,
       (len(q.tokens) - len(q.rest) + len(t.tokens) - len(t.rest))::INTEGER AS removed
FROM test_pairs
JOIN kept q ON q.text_id = sha256(coalesce(search_term, ''))
JOIN kept t ON t.text_id = sha256(coalesce(product_title, ''))
