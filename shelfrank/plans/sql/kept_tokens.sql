-- Each token of each distinct text that is no stop word, with its place in the text.
SELECT text_id, token, place
FROM (
    SELECT text_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM text_tokens
)
WHERE token NOT IN (SELECT word FROM stop_words)
