SELECT scheme, segment, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER (PARTITION BY scheme) AS pct,
    count(price) AS n_priced, avg(price) AS price_mean, median(price) AS price_median, stddev_samp(price) AS price_std
FROM train JOIN scheme_labels USING (sale_id) GROUP BY scheme, segment
