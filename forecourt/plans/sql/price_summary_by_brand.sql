SELECT brand, count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM train) AS pct, count(price) AS n_priced,
    avg(price) AS price_mean, median(price) AS price_median, stddev_samp(price) AS price_std,
    min(price) AS price_min, max(price) AS price_max
FROM train WHERE brand IS NOT NULL GROUP BY brand
