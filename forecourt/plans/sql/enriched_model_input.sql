SELECT final.* EXCLUDE (car_age_month, reg_year, is_year_start, creat_year),
    power::DOUBLE * power AS power_squared, car_age::DOUBLE * car_age AS car_age_squared,
    kilometer * kilometer AS kilometer_squared, power::DOUBLE * car_age AS power_x_car_age,
    power * kilometer AS power_x_kilometer,
    coalesce(v_14 NOT BETWEEN lower_fence AND upper_fence, false)::BIGINT AS is_v14_outlier
FROM final JOIN train_stats ON column_name = 'v_14'
