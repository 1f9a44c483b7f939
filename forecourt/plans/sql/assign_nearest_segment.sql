WITH centres AS (
    SELECT segment, column_name, avg(z) AS centre
    FROM anchor_cells WHERE dataset = 'train' AND segment IS NOT NULL GROUP BY ALL
)
SELECT sale_id, centres.segment, sqrt(sum((z - centre) ** 2)) AS distance
FROM anchor_cells LEFT JOIN centres USING (column_name) WHERE dataset = 'score' GROUP BY sale_id, centres.segment
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY distance, centres.segment) = 1
