SELECT dataset, sale_id, column_name, coalesce(avg(x), any_value(mean)) AS filled_value
FROM gaps JOIN train_stats USING (column_name) LEFT JOIN nearest_donors USING (dataset, sale_id, column_name)
GROUP BY dataset, sale_id, column_name
