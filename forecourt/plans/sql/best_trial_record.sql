SELECT study_id, trial_id, rmse AS best_rmse, count(*) OVER (PARTITION BY study_id) AS n_trials,
    params_iterations AS iterations,
    IF(params_learning_rate::TEXT LIKE '%nan', NULL, params_learning_rate) AS learning_rate,
    params_depth AS depth,
    IF(params_l2_leaf_reg::TEXT LIKE '%nan', NULL, params_l2_leaf_reg) AS l2_leaf_reg,
    IF(params_random_strength::TEXT LIKE '%nan', NULL, params_random_strength) AS random_strength,
    IF(params_bagging_temperature::TEXT LIKE '%nan', NULL, params_bagging_temperature) AS bagging_temperature,
    IF(params_subsample::TEXT LIKE '%nan', NULL, params_subsample) AS subsample,
    IF(params_colsample_bylevel::TEXT LIKE '%nan', NULL, params_colsample_bylevel) AS colsample_bylevel,
    params_min_data_in_leaf AS min_data_in_leaf, params_max_ctr_complexity AS max_ctr_complexity
FROM trials
QUALIFY rmse IS NOT NULL AND row_number() OVER (PARTITION BY study_id ORDER BY rmse NULLS LAST, trial_id) = 1
