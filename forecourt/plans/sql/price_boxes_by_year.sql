WITH years AS (
    SELECT reg_date // 10000 AS year FROM train WHERE year >= 2005 GROUP BY year ORDER BY count(*) DESC, year LIMIT 10
),
grouped AS (
    SELECT 'all' AS row_group, price FROM train
    UNION ALL SELECT year::VARCHAR, price FROM train JOIN years ON year = reg_date // 10000
),
boxes AS (
    SELECT row_group, quantile_cont(price, 0.25) AS q1, median(price) AS median, quantile_cont(price, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM grouped GROUP BY row_group
)
SELECT row_group, count(*) AS n_rows, count(price) AS n_priced, q1, median, q3,
    min(price) FILTER (price >= low) AS whisker_low, max(price) FILTER (price <= high) AS whisker_high,
    count(*) FILTER (price < low) AS n_below, count(*) FILTER (price > high) AS n_above
FROM grouped JOIN boxes USING (row_group) GROUP BY ALL
