SELECT row_number() OVER (ORDER BY power DESC, sale_id) AS place, sale_id, power, price, car_age
FROM aged_train WHERE power > 600 QUALIFY place <= 10
