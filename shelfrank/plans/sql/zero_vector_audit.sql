SELECT pair_set, field,
       CASE WHEN text_id = sha256('') THEN 'empty_text' WHEN len(tokens) = 0 THEN 'no_tokens'
            WHEN n_buckets = 0 THEN 'only_stop_words' WHEN square = 0 THEN 'zero_idf'
            ELSE 'normal' END AS cause,
       sum(copies)::BIGINT AS n_rows, count(*) AS texts, sum(copies) / max(s.n_rows) AS share
FROM text_squares s JOIN text_tokens USING (text_id)
GROUP BY pair_set, field, cause
