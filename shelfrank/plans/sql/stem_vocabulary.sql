SELECT token, stem, count(*) AS occurrences
FROM raw_texts JOIN kept_tokens USING (text_id) JOIN token_stems USING (token)
GROUP BY token, stem
