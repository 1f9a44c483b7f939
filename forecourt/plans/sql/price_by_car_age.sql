SELECT car_age, count(*) AS n_rows, count(price) AS n_priced, avg(price) AS price_mean
FROM aged_train WHERE car_age <= 25 GROUP BY car_age
