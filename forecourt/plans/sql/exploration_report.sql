SELECT count(*) AS n_rows,
    (SELECT sum(list_sum([*COLUMNS(*)])) FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM train))::BIGINT AS n_missing_cells,
    avg(price) AS price_mean, median(price) AS price_median, stddev_samp(price) AS price_std,
    (SELECT skew FROM train_stats WHERE column_name = 'price') AS price_skewness,
    (SELECT excess_kurtosis FROM train_stats WHERE column_name = 'price') AS price_kurtosis,
    avg(car_age) AS car_age_mean, median(car_age) AS car_age_median, max(power) AS max_power,
    count(*) FILTER (power > 300) AS n_power_over_300, count(*) FILTER (price < 100) AS n_price_under_100,
    count(*) FILTER (price > 50000) AS n_price_over_50000,
    count(*) FILTER (power > 300 OR price < 100) AS n_to_remove, 100 * n_to_remove / n_rows AS pct_to_remove
FROM aged_train
