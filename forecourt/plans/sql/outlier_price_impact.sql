WITH members AS (
    SELECT x, price, unnest(['all', IF(x BETWEEN lower_fence AND upper_fence, 'normal', 'outlier')]) AS row_group
    FROM train_cells JOIN train_stats USING (column_name) WHERE column_name = 'v_14' AND x IS NOT NULL
),
summary AS (
    SELECT row_group, count(x) AS n_rows, avg(x) AS v14_mean, median(x) AS v14_median, min(x) AS v14_min,
        max(x) AS v14_max,
        avg(price) AS price_mean, IF(row_group = 'outlier' AND n_rows = 0, 0, nullif(corr(x, price), 'NaN')) AS r_price
    FROM (SELECT unnest(['all', 'normal', 'outlier']) AS row_group) LEFT JOIN members USING (row_group)
    GROUP BY row_group
),
normal AS (SELECT price_mean FROM summary WHERE row_group = 'normal')
SELECT *, price_mean - (FROM normal) AS price_gap,
    100 * (price_mean - (FROM normal)) / nullif((FROM normal), 0) AS price_gap_pct
FROM summary
