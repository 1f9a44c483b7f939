SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, number_value, text_value) AS place,
    number_value, text_value, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pct
FROM (
    SELECT column_name, x AS number_value, NULL::VARCHAR AS text_value FROM train_cells
    WHERE column_name IN ('brand', 'body_type', 'fuel_type', 'gearbox', 'seller')
    UNION ALL SELECT 'reg_year', reg_date // 10000, NULL FROM train
    UNION ALL SELECT 'not_repaired_damage', NULL, not_repaired_damage FROM train
)
WHERE number_value IS NOT NULL OR text_value IS NOT NULL
GROUP BY column_name, number_value, text_value
QUALIFY column_name <> 'brand' OR place <= 10
