WITH ruled AS (
    SELECT * FROM cells JOIN plausible_ranges USING (column_name) WHERE dataset = 'train' OR column_name <> 'price'
)
SELECT dataset, column_name AS rule_name, count(*) FILTER (x < low) AS n_below, count(*) FILTER (x > high) AS n_above,
    n_below + n_above AS n_violations, 100 * n_violations / count(*) AS pct
FROM ruled GROUP BY dataset, column_name
UNION ALL
SELECT dataset, 'any', NULL, NULL, count(DISTINCT sale_id) FILTER (x NOT BETWEEN low AND high) AS n_violations,
    100 * n_violations / count(DISTINCT sale_id)
FROM ruled GROUP BY dataset
