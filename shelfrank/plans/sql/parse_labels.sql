WITH numbers AS (
    SELECT id, relevance AS raw_relevance, trim(relevance, ' ') AS text,
           CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(text AS DOUBLE) END AS number
    FROM train_pairs
)
SELECT id, raw_relevance,
       CASE WHEN coalesce(text, '') = '' THEN 'missing'
            WHEN isfinite(number) THEN 'ok' ELSE 'invalid' END AS status,
       CASE WHEN isfinite(number) THEN number END AS relevance
FROM numbers
