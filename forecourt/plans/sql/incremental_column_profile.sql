WITH
delivered AS (
    SELECT coalesce(left(creat_date::TEXT, 6)::BIGINT, 0) AS arrival,
        COLUMNS(* EXCLUDE (sale_id, not_repaired_damage))::DOUBLE
    FROM train
),
covered AS (
    SELECT sale_month, column_name, x, x - favg(x) OVER (PARTITION BY sale_month, column_name) AS d
    FROM (SELECT DISTINCT arrival AS sale_month FROM delivered)
    JOIN (FROM delivered UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (arrival)))))
        ON arrival <= sale_month
),
sums AS (
    SELECT sale_month, column_name, count(*) AS n_rows, count(x) AS n, favg(x) AS mean, min(x) AS low, max(x) AS high,
        avg(d * d) AS m2, avg(d * d * d) AS m3, avg(d * d * d * d) AS m4
    FROM covered GROUP BY ALL
)
SELECT sale_month, column_name, n_rows, n_rows - n AS n_missing, n AS n_values, mean,
    CASE WHEN n < 2 THEN NULL WHEN low = high THEN 0 ELSE sqrt(m2 * n / (n - 1)) END AS std,
    low AS minimum, high AS maximum,
    CASE WHEN n < 3 THEN NULL WHEN low = high THEN 0 ELSE m3 / pow(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skew,
    CASE WHEN n < 4 THEN NULL WHEN low = high THEN 0
        ELSE ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS excess_kurtosis
FROM sums
