SELECT * FROM train ORDER BY sale_id LIMIT 5
