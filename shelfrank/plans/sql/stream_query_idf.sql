SELECT *, ln((n_rows + 1) / (doc_freq + 1)) AS idf
FROM (
    SELECT bucket, count(*) AS doc_freq, (SELECT count(*) FROM distinct_requests) AS n_rows
    FROM distinct_requests JOIN text_buckets ON text_id = sha256(coalesce(search_term, ''))
    GROUP BY bucket
)
