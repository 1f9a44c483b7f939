SELECT car_age, count(*) AS n_rows, avg(price) AS price_mean, avg(brand_power) AS brand_power_mean
FROM (
    SELECT car_age, price, IF(brand IS NULL, avg(power) OVER (), avg(power) OVER (PARTITION BY brand)) AS brand_power
    FROM aged_train WHERE power <= 300 AND price >= 100
)
WHERE car_age <= 25 GROUP BY car_age
