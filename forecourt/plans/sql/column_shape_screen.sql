SELECT column_name AS feature, n_values, sample_variance, skew, excess_kurtosis,
    coalesce(sample_variance < 0.01, false) AS is_low_variance, IF(is_low_variance, n_distinct, NULL) AS n_distinct,
    CASE WHEN skew > 2 THEN 'right' WHEN skew < -2 THEN 'left' ELSE 'none' END AS skew_side
FROM train_stats WHERE column_name <> 'price'
