SELECT update_id, sale_id, car_age, power, coalesce(power / nullif(kilometer, 0), 0) AS power_per_km,
    coalesce(kilometer / nullif(car_age, 0), 0) AS km_per_year,
    coalesce(power / nullif(car_age, 0), 0) AS power_age_ratio,
    brand_features.* EXCLUDE (brand_key)
FROM (SELECT * REPLACE (CASE WHEN power < 0 THEN 0 WHEN power > 600 THEN 600 ELSE power END AS power) FROM aged_updates)
JOIN brand_features ON brand IS NOT DISTINCT FROM brand_key
