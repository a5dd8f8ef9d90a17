SELECT bucket, count(*) AS stems, sum(uses)::BIGINT AS occurrences,
       first(stem ORDER BY uses DESC, stem) AS top_stem, max(uses) / sum(uses) AS top_share
FROM (SELECT stem, sum(occurrences) AS uses FROM stem_vocabulary GROUP BY stem)
JOIN stem_buckets USING (stem)
GROUP BY bucket
HAVING count(*) > 1
