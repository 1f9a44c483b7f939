SELECT * EXCLUDE (column_name) FROM changed_statistics WHERE column_name = 'power' AND statistic <> 'r_price'
