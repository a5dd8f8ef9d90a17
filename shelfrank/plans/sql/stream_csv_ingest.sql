SELECT feed, count(DISTINCT file_name) AS files,
       count(*) FILTER (verdict = 'accepted') AS records,
       count(DISTINCT fields[list_position(names, 'product_uid')])
           FILTER (verdict = 'accepted') AS products,
       count(*) FILTER (verdict NOT IN ('header', 'accepted')) AS rejected_lines
FROM checked_lines
WHERE feed IN ('train', 'test', 'attributes', 'descriptions')
GROUP BY feed
