WITH with_segment AS (SELECT * FROM preprocessed LEFT JOIN segment_labels USING (dataset, sale_id)),
stored AS (
    SELECT 'raw' AS stage, dataset, COLUMNS(* EXCLUDE (dataset)) IS NULL FROM listings
    UNION ALL BY NAME SELECT 'featured' AS stage, dataset, COLUMNS(* EXCLUDE (dataset)) IS NULL FROM featured
    UNION ALL BY NAME SELECT 'preprocessed' AS stage, dataset, COLUMNS(* EXCLUDE (dataset)) IS NULL FROM preprocessed
    UNION ALL BY NAME SELECT 'segmented' AS stage, dataset, COLUMNS(* EXCLUDE (dataset)) IS NULL FROM with_segment
    UNION ALL BY NAME SELECT 'final' AS stage, dataset, COLUMNS(* EXCLUDE (dataset)) IS NULL FROM final
),
segment_counts AS (
    SELECT 'segmented' AS stage, dataset, count(DISTINCT segment) AS n_segments FROM with_segment GROUP BY dataset
)
SELECT stage, dataset, count(*) FILTER (column_name = 'sale_id') AS n_rows, count(DISTINCT column_name) AS n_columns,
    n_columns - (stage IN ('raw', 'featured'))::BIGINT AS n_numeric, (stage IN ('raw', 'featured'))::BIGINT AS n_text,
    count(*) FILTER (is_missing) AS n_missing_cells, n_segments
FROM (FROM stored UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (stage, dataset)))))
LEFT JOIN segment_counts USING (stage, dataset)
WHERE dataset = 'train' OR column_name <> 'price'
GROUP BY stage, dataset, n_segments
