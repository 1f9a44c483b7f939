SELECT trial_id, study_id, row_number() OVER history AS run_no, rmse,
    IF(rmse IS NULL, NULL, row_number() OVER (PARTITION BY study_id ORDER BY rmse NULLS LAST, trial_id)) AS place,
    coalesce(place <= 10, false) AS in_first_ten, min(rmse) OVER history AS best_so_far
FROM trials WINDOW history AS (PARTITION BY study_id ORDER BY trial_id)
