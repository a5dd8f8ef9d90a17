WITH flagged AS (
    SELECT sent_at, received_at > sent_at + INTERVAL 1 HOUR AS is_late,
           EXISTS (SELECT 1 FROM product_descriptions d WHERE d.product_uid = r.product_uid)
               AS is_described,
           coalesce(search_term, '') AS query,
           NOT regexp_full_match(query, ' +') AND list_bool_or(
               [contains(coalesce(product_title, ''), piece)
                FOR piece IN string_split(rtrim(query, ' '), ' ')]) AS is_matched
    FROM distinct_requests r
)
SELECT sent_at::DATE AS request_date, hour(sent_at)::INTEGER AS request_hour, count(*) AS requests,
       count(*) FILTER (is_late) AS late_requests,
       count(*) FILTER (NOT is_described) AS no_description,
       count(*) FILTER (is_matched) AS title_matches, title_matches / requests AS match_rate
FROM flagged
GROUP BY request_date, request_hour
