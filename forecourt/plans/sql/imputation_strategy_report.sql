SELECT segment, column_name, count(*) FILTER (dataset = 'train') AS n_train,
    count(*) FILTER (is_missing AND dataset = 'train') AS train_missing,
    count(*) FILTER (is_missing AND dataset = 'score') AS score_missing,
    train_missing / nullif(n_train, 0) AS missing_rate,
    IF(column_name = 'not_repaired_damage',
        CASE WHEN n_train = train_missing THEN 'leave' WHEN missing_rate > 0.5 THEN 'unknown' ELSE 'mode' END,
        CASE WHEN n_train - train_missing < 5 THEN 'leave' WHEN missing_rate < 0.1 THEN 'median'
            ELSE 'knn' END) AS strategy,
    IF(strategy = 'leave', 0, train_missing + score_missing) AS n_filled,
    train_missing + score_missing - n_filled AS n_left
FROM (
    SELECT dataset, segment, column_name, x IS NULL AS is_missing FROM vehicle_cells
    UNION ALL SELECT dataset, segment, 'not_repaired_damage', damage IS NULL FROM stated_damage
)
WHERE segment IS NOT NULL GROUP BY segment, column_name HAVING bool_or(is_missing)
