SELECT feed, file_name, header_ok, count(*) - 1 AS data_lines,
       count(*) FILTER (verdict = 'bad_header') AS bad_header,
       count(*) FILTER (verdict = 'blank') AS blank,
       count(*) FILTER (verdict = 'repeated_header') AS repeated_header,
       count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'wrong_width') AS wrong_width,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM checked_lines
GROUP BY feed, file_name, header_ok
