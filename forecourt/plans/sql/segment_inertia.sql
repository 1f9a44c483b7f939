SELECT scheme, segment, max(n) AS n_rows, sum(squares) AS inertia,
    sum(sum(squares)) OVER (PARTITION BY scheme) AS scheme_inertia
FROM (
    SELECT scheme, scheme_labels.segment, column_name, count(*) AS n, count(*) * var_pop(z) AS squares
    FROM anchor_cells JOIN scheme_labels USING (sale_id) WHERE dataset = 'train' GROUP BY ALL
)
GROUP BY scheme, segment
