SELECT dataset, column_name, n_rows, n_rows - n_values AS n_missing, n_values, mean, std, minimum, q1, median, q3,
    maximum
FROM column_stats WHERE column_name <> 'car_age' AND (dataset = 'train' OR column_name <> 'price')
