WITH old_columns AS (
    SELECT dataset, column_name, replace(lower(cell.type), 'varchar', 'string') AS old_type,
        count(*) FILTER (cell.missing) AS old_missing
    FROM (
        SELECT dataset, {'type': typeof(COLUMNS(* EXCLUDE (dataset))), 'missing': COLUMNS(* EXCLUDE (dataset)) IS NULL}
        FROM listings
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset))))
    GROUP BY ALL
),
new_columns AS (
    SELECT dataset, column_name, replace(lower(cell.type), 'varchar', 'string') AS new_type,
        count(*) FILTER (cell.missing) AS new_missing
    FROM (
        SELECT dataset, {'type': typeof(COLUMNS(* EXCLUDE (dataset))), 'missing': COLUMNS(* EXCLUDE (dataset)) IS NULL}
        FROM final
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset))))
    GROUP BY ALL
)
SELECT dataset, column_name,
    CASE WHEN new_type IS NULL THEN 'old_only' WHEN old_type IS NULL THEN 'new_only' ELSE 'both' END AS presence,
    old_type, new_type, old_missing, new_missing
FROM old_columns FULL JOIN new_columns USING (dataset, column_name)
WHERE dataset = 'train' OR column_name <> 'price'
