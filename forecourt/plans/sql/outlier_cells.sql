SELECT sale_id, column_name, x AS cell_value, lower_fence, upper_fence, (x - mean) / population_std AS z_score,
    x NOT BETWEEN lower_fence AND upper_fence AS is_iqr_outlier, abs(z_score) > 3 AS is_z_outlier
FROM train_cells JOIN train_stats USING (column_name)
WHERE column_name IN ('price', 'power', 'kilometer', 'v_14') AND minimum < maximum AND (is_iqr_outlier OR is_z_outlier)
