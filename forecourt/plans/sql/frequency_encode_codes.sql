SELECT dataset, sale_id,
    IF(name IS NULL, NULL, count(*) FILTER (dataset = 'train') OVER (PARTITION BY name)) AS name_freq,
    IF(model IS NULL, NULL, count(*) FILTER (dataset = 'train') OVER (PARTITION BY model)) AS model_freq,
    IF(brand IS NULL, NULL, count(*) FILTER (dataset = 'train') OVER (PARTITION BY brand)) AS brand_freq,
    IF(region_code IS NULL, NULL,
        count(*) FILTER (dataset = 'train') OVER (PARTITION BY region_code)) AS region_code_freq
FROM listings
