-- The similarities of each distinct query and product text that meet in a pair.
WITH dots AS (
    SELECT c.pair_set, c.query_id, c.field, c.text_id,
           coalesce(sum(q.weight * d.weight ORDER BY q.bucket), 0) AS dot
    FROM (SELECT DISTINCT pair_set, query_id, field, text_id FROM compared_texts) c
    LEFT JOIN (SELECT * FROM text_weights WHERE field = 'query') q
           ON q.pair_set = c.pair_set AND q.text_id = c.query_id
    LEFT JOIN text_weights d
           ON d.pair_set = c.pair_set AND d.field = c.field AND d.text_id = c.text_id
          AND d.bucket = q.bucket
    GROUP BY c.pair_set, c.query_id, c.field, c.text_id
)
SELECT c.*, q.square AS qq, d.square AS dd,
       CASE WHEN qq * dd = 0 THEN 1 ELSE dot / sqrt(qq * dd) END AS cosine,
       1 / (1 + sqrt(greatest(qq + dd - 2 * dot, 0))) AS euclidean,
       CASE WHEN qq + dd = 0 THEN 1 ELSE dot / (qq + dd - dot) END AS tanimoto
FROM dots c
JOIN text_squares q ON q.pair_set = c.pair_set AND q.field = 'query' AND q.text_id = c.query_id
JOIN text_squares d ON d.pair_set = c.pair_set AND d.field = c.field AND d.text_id = c.text_id
