SELECT round(relevance * 100)::BIGINT AS grade_hundredths, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER () AS share, count(DISTINCT product_uid) AS products,
       avg(title_cosine) AS mean_title_cosine, avg(description_cosine) AS mean_description_cosine,
       avg(attributes_cosine) AS mean_attributes_cosine
FROM featurize_train_pairs
GROUP BY grade_hundredths
