SELECT model_name, count(*) AS n_rows, count(*) - count(prediction) AS n_missing,
    avg(prediction) AS mean, stddev_samp(prediction) AS std, min(prediction) AS minimum,
    quantile_cont(prediction, 0.25) AS q1, median(prediction) AS median, quantile_cont(prediction, 0.75) AS q3,
    max(prediction) AS maximum
FROM predictions GROUP BY model_name
