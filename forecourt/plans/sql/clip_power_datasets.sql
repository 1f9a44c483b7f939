SELECT dataset, 'success' AS status, count(*) AS n_rows,
    count(*) FILTER (old_x < 0) AS n_below, count(*) FILTER (old_x > 600) AS n_above,
    100 * (n_below + n_above) / n_rows AS pct_clipped,
    min(old_x)::BIGINT AS old_min, max(old_x)::BIGINT AS old_max, avg(old_x) AS old_mean,
    min(new_x)::BIGINT AS new_min, max(new_x)::BIGINT AS new_max, avg(new_x) AS new_mean
FROM changed_cells WHERE column_name = 'power' GROUP BY dataset
UNION ALL BY NAME
SELECT 'absent' AS dataset, 'failed' AS status
