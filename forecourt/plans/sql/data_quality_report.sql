SELECT dataset, column_name, n_values, mean, median, std, minimum, maximum, lower_fence, upper_fence,
    count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence) AS n_iqr,
    count(*) FILTER (minimum < maximum AND abs(x - mean) > 3 * population_std) AS n_zscore,
    count(*) FILTER (x NOT BETWEEN low AND high) AS n_rule,
    count(*) FILTER (x NOT BETWEEN low AND high) > 1000 AS is_severe
FROM cells JOIN column_stats USING (dataset, column_name) LEFT JOIN plausible_ranges USING (column_name)
WHERE column_name IN ('power', 'kilometer', 'car_age', 'region_code') OR (column_name = 'price' AND dataset = 'train')
GROUP BY ALL
