SELECT dataset, check_name, count(*) FILTER (passes IS NOT TRUE) AS n_failed, 100 * n_failed / count(*) AS pct,
    coalesce(min(sale_id, 5) FILTER (passes IS NOT TRUE), []) AS example_ids
FROM (
    SELECT dataset, sale_id, unnest(['power_per_km', 'power_age_ratio', 'km_per_year', 'power']) AS check_name,
        unnest([power_per_km >= 0, power_age_ratio >= 0, km_per_year BETWEEN 0 AND 10,
            power BETWEEN 0 AND 600]) AS passes
    FROM featured
)
GROUP BY dataset, check_name
