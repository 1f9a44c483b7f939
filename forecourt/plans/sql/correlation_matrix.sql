WITH kept AS (
    SELECT * FROM train_cells SEMI JOIN (SELECT sale_id FROM train WHERE power <= 300) USING (sale_id)
    WHERE column_name IN ('price', 'power', 'kilometer') OR column_name ^@ 'v_'
)
SELECT a.column_name AS column_a, b.column_name AS column_b, regr_count(a.x, b.x)::BIGINT AS n_pairs,
    nullif(corr(a.x, b.x), 'NaN') AS r
FROM kept a JOIN kept b USING (sale_id) GROUP BY ALL
