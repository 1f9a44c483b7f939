SELECT dataset, compared, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct, sum(n - 1)::BIGINT AS n_duplicates,
    max(n) AS largest_group
FROM (
    SELECT 'all_columns' AS compared, *, count(*) AS n FROM all_listings GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'without_ids' AS compared, * EXCLUDE (sale_id, update_id, changed_at, arrived_at), count(*) AS n
    FROM all_listings GROUP BY ALL
)
GROUP BY dataset, compared
