SELECT *,
    IF(r IS NULL, NULL, row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, feature)) AS abs_place,
    IF(r IS NULL, NULL, row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, feature)) AS signed_place,
    CASE WHEN r > 0 THEN 'positive' WHEN r <= 0 THEN 'negative' END AS direction, abs(r) < 0.05 AS is_weak
FROM (
    SELECT column_name AS feature, regr_count(x, price)::BIGINT AS n_pairs, nullif(corr(x, price), 'NaN') AS r
    FROM feature_cells GROUP BY ALL
)
