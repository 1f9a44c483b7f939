SELECT dataset, column_name, unnest([1, 5, 10, 25, 50, 75, 90, 95, 99])::BIGINT AS pct,
    unnest(quantile_cont(x, [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99])) AS quantile_value
FROM (SELECT * FROM measurement_cells UNION ALL SELECT * FROM train_cells WHERE column_name = 'price')
GROUP BY dataset, column_name
