SELECT segment, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
    count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence) AS n_outliers,
    100 * n_outliers / nullif(count(x), 0) AS pct, coalesce(pct > 10, false) AS is_flagged
FROM train_cells JOIN train_stats USING (column_name)
WHERE column_name = 'v_14' AND segment IS NOT NULL GROUP BY segment
