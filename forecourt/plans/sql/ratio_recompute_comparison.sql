SELECT * RENAME (column_name AS ratio) FROM changed_statistics
WHERE column_name <> 'power' AND statistic <> 'count' AND (dataset = 'train' OR statistic <> 'r_price')
