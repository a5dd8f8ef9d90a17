SELECT search_term, product_uid, count(*) AS judgments, min(relevance) AS min_relevance,
       max(relevance) AS max_relevance, avg(relevance) AS mean_relevance
FROM (SELECT DISTINCT id, search_term, product_uid, relevance FROM enrich_pairs)
WHERE product_uid IS NOT NULL AND relevance IS NOT NULL
GROUP BY search_term, product_uid
HAVING count(DISTINCT relevance) > 1
