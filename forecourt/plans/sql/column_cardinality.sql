SELECT column_name, n_distinct, CASE WHEN n_distinct > 50 THEN 'high' WHEN n_distinct > 10 THEN 'medium'
    ELSE 'low' END AS grade,
    column_name = 'not_repaired_damage' OR n_distinct < 10 AS is_categorical
FROM (
    SELECT column_name, n_distinct FROM train_stats WHERE column_name NOT IN ('price', 'car_age')
    UNION ALL SELECT 'not_repaired_damage', count(DISTINCT not_repaired_damage) FROM train
)
