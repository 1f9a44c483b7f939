WITH points AS (
    SELECT column_name AS series, x FROM train_cells
    WHERE x IS NOT NULL AND column_name IN ('price', 'v_0', 'v_1', 'kilometer', 'car_age')
    UNION ALL SELECT 'log_price', ln(1 + price) FROM train WHERE price >= 0
    UNION ALL SELECT 'power', least(greatest(power, 0), 300) FROM train WHERE power IS NOT NULL
),
spans AS (
    SELECT series, IF(series IN ('kilometer', 'car_age'), 50, 100) AS bins,
        min(x) - IF(min(x) = max(x), 0.5, 0) AS low, max(x) + IF(min(x) = max(x), 0.5, 0) AS high
    FROM points GROUP BY series
),
counts AS (
    SELECT series, least(floor(bins * (x - low) / (high - low)), bins - 1)::BIGINT AS bin_no, count(*) AS n
    FROM points JOIN spans USING (series) GROUP BY ALL
)
SELECT series, bin_no, low + bin_no * (high - low) / bins AS lower_edge,
    low + (bin_no + 1) * (high - low) / bins AS upper_edge, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM spans) LEFT JOIN counts USING (series, bin_no)
