WITH held AS (
    SELECT DISTINCT field, text, copies, stem AS term
    FROM (SELECT field, text, text_id, count(*) AS copies FROM raw_texts GROUP BY ALL)
    JOIN kept_tokens USING (text_id) JOIN token_stems USING (token)
)
SELECT term, sum(copies)::BIGINT AS pair_rows, count(*) AS search_terms, min(text) AS example
FROM held
WHERE term <> ''
GROUP BY term
HAVING bool_and(field = 'query')
