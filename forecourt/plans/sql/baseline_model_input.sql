SELECT dataset, sale_id, coalesce(model, -1) AS model, brand, coalesce(body_type, -1) AS body_type,
    coalesce(fuel_type, -1) AS fuel_type, coalesce(gearbox, -1) AS gearbox, power, kilometer, region_code, price,
    COLUMNS('^v_'), reg_year, reg_month, reg_day, creat_year, creat_month, creat_day, car_age, car_age_month
FROM featured WHERE dataset = 'score' OR (power <= 300 AND price >= 100)
