WITH final_cells AS (
    SELECT *, IF(min(x) OVER same_feature < max(x) OVER same_feature, x - avg(x) OVER same_feature, NULL) AS deviation
    FROM (SELECT price, COLUMNS(* EXCLUDE (dataset, sale_id, price))::DOUBLE FROM final WHERE dataset = 'train')
        UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (price))))
    WINDOW same_feature AS (PARTITION BY feature)
)
SELECT feature,
    CASE WHEN feature ^@ 'v_' THEN 'anonymous' WHEN feature ^@ 'brand_' THEN 'brand'
        WHEN feature IN ('power_per_km', 'km_per_year', 'power_age_ratio') THEN 'ratios'
        WHEN regexp_matches(feature, '^is_|_quarter$') THEN 'flags'
        WHEN regexp_matches(feature, '^(reg|creat|car)_') THEN 'time' ELSE 'basic' END AS family,
    count(*) - count(x) AS n_missing, IF(family = 'basic', count(DISTINCT x), NULL) AS n_distinct,
    count(*) FILTER (x < 0) AS n_negative, min(x) AS minimum, max(x) AS maximum, var_samp(x) AS sample_variance,
    CASE WHEN count(x) < 3 THEN NULL WHEN minimum = maximum THEN 0 ELSE skewness(deviation) END AS skew,
    nullif(corr(x, price), 'NaN') AS r_price, coalesce(sample_variance < 0.01, false) AS is_low_variance,
    coalesce(abs(skew) > 2, false) AS is_skewed, coalesce(abs(r_price) < 0.05, false) AS is_weak
FROM final_cells GROUP BY feature
