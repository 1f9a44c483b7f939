SELECT segment, count(*) AS n_rows, avg(price) AS price_mean, median(price) AS price_median,
    stddev_samp(price) AS price_std, min(price) AS price_min, max(price) AS price_max,
    avg(power) AS power_mean, avg(kilometer) AS kilometer_mean,
    avg(v_0) AS v_0_mean, avg(v_1) AS v_1_mean, avg(v_2) AS v_2_mean, avg(v_3) AS v_3_mean,
    max(avg(price)) OVER () - min(avg(price)) OVER () AS price_spread
FROM segmented WHERE dataset = 'train' AND segment IS NOT NULL GROUP BY segment
