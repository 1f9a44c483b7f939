SELECT column_name, lower_fence, upper_fence, n_below, n_above, n_below + n_above AS n_outliers,
    100 * n_outliers / n_rows AS pct, pct > 5 AS is_flagged,
    CASE WHEN pct < 5 THEN 'mild' WHEN pct < 10 THEN 'moderate' ELSE 'severe' END AS severity,
    skew, excess_kurtosis, row_number() OVER (ORDER BY n_outliers DESC, column_name) AS place
FROM (
    SELECT column_name, count(*) FILTER (x < lower_fence) AS n_below, count(*) FILTER (x > upper_fence) AS n_above
    FROM train_cells JOIN train_stats USING (column_name) WHERE column_name ^@ 'v_' GROUP BY column_name
) JOIN train_stats USING (column_name)
