SELECT study_id, replace(parameter, 'params_', '') AS param_name, count(*) AS n_trials,
    coalesce(abs(nullif(corr(x, rmse), 'NaN')), 0) AS importance,
    row_number() OVER (PARTITION BY study_id ORDER BY round(importance, 9) DESC, param_name) AS place
FROM (SELECT study_id, rmse, COLUMNS('^params_')::DOUBLE FROM trials) UNPIVOT (x FOR parameter IN (COLUMNS('^params_')))
WHERE parameter <> 'params_iterations' AND rmse IS NOT NULL AND x::TEXT NOT LIKE '%nan'
GROUP BY study_id, parameter HAVING n_trials >= 2 QUALIFY place <= 8
