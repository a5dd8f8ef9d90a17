SELECT request_id, product_uid, product_title, search_term, count(*) AS votes,
       avg(grade) AS relevance
FROM distinct_requests JOIN (SELECT DISTINCT * FROM request_grades) USING (request_id)
WHERE grade IN (1, 2, 3)
GROUP BY request_id, product_uid, product_title, search_term
