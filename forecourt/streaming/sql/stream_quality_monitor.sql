SELECT coalesce(changed_at, arrived_at)::DATE AS change_day, count(*) AS n_updates,
    count(*) FILTER (model + body_type + fuel_type + gearbox IS NULL) AS n_incomplete,
    count(*) FILTER (bad_power) AS n_bad_power, count(*) FILTER (bad_kilometer) AS n_bad_kilometer,
    count(*) FILTER (bad_price) AS n_bad_price, count(*) FILTER (bad_car_age) AS n_bad_car_age,
    count(*) FILTER (bad_power OR bad_kilometer OR bad_price OR bad_car_age) AS n_bad_any
FROM (
    SELECT *, power NOT BETWEEN 0 AND 300 AS bad_power, kilometer NOT BETWEEN 0 AND 30 AS bad_kilometer,
        price NOT BETWEEN 100 AND 100000 AS bad_price, car_age NOT BETWEEN 0 AND 30 AS bad_car_age
    FROM aged_updates
)
GROUP BY change_day
