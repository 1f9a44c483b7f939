SELECT column_name AS ratio, count(*) FILTER (raw_power > 600) AS n_rows,
    avg(old_x) FILTER (raw_power > 600) AS old_mean, avg(new_x) FILTER (raw_power > 600) AS new_mean,
    100 * (new_mean - old_mean) / nullif(old_mean, 0) AS pct_change
FROM changed_cells WHERE dataset = 'train' AND column_name <> 'power' GROUP BY column_name
