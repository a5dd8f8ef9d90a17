SELECT pair_set, feature, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_pop(value) AS stddev_value,
       count(*) FILTER (abs(value) <= 1e-12) AS zero_rows,
       count(*) FILTER (abs(value - 1) <= 1e-12) AS one_rows
FROM (
    UNPIVOT (SELECT * EXCLUDE (id, product_uid, relevance) FROM pair_features)
    ON COLUMNS(* EXCLUDE (pair_set)) INTO NAME feature VALUE value
)
GROUP BY pair_set, feature
