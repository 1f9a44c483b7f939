WITH scores AS (
    SELECT model_name, unnest(['rmse', 'mae', 'r2']) AS metric, n_pairs, unnest([rmse, mae, r2]) AS metric_value,
        unnest([-1, -1, 1]) AS direction, unnest([5, 2, 0.001]) AS margin
    FROM model_errors WHERE row_group = 'all'
)
SELECT model_name, metric, n_pairs, metric_value,
    max(metric_value) FILTER (model_name = 'baseline') OVER (PARTITION BY metric) AS baseline_value,
    round(direction * (metric_value - baseline_value), IF(metric = 'r2', 13, 9)) AS gain,
    100 * gain / nullif(abs(baseline_value), 0) AS gain_pct,
    CASE WHEN gain > 0 THEN 'better' WHEN -gain < margin THEN 'level' WHEN gain IS NOT NULL THEN 'worse' END AS verdict,
    metric_value IS NOT NULL AND row_number() OVER (
        PARTITION BY metric ORDER BY round(direction * metric_value, 9) DESC NULLS LAST, model_name
    ) = 1 AS is_best
FROM scores
