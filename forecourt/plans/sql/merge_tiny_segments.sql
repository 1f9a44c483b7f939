WITH profiles AS (
    SELECT segment, column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std
    FROM (
        SELECT segment, column_name, IF(column_name = 'power' AND x IS NOT NULL, least(greatest(x, 0), 600), x) AS x
        FROM train_cells WHERE segment IS NOT NULL AND column_name IN ('power', 'kilometer', 'price', 'car_age')
    )
    GROUP BY ALL
),
moves AS (
    SELECT tiny.segment, large.segment AS target,
        sqrt(coalesce(sum(((tiny.mean - large.mean) / nullif(large.std, 0)) ** 2), 0)) AS distance
    FROM profiles tiny JOIN profiles large USING (column_name) WHERE tiny.n < 100 AND large.n >= 100
    GROUP BY tiny.segment, large.segment
    QUALIFY row_number() OVER (PARTITION BY tiny.segment ORDER BY distance, target) = 1
)
SELECT dataset, sale_id, segment, coalesce(target, segment) AS merged_segment, distance
FROM segmented LEFT JOIN moves USING (segment)
