SELECT column_name, count(*) FILTER (is_missing AND dataset = 'train') AS train_missing,
    100 * train_missing / count(*) FILTER (dataset = 'train') AS train_pct,
    IF(column_name = 'price', NULL, count(*) FILTER (is_missing AND dataset = 'score')) AS score_missing,
    100 * score_missing / count(*) FILTER (dataset = 'score') AS score_pct,
    row_number() OVER (ORDER BY train_missing DESC, column_name) AS place,
    column_name NOT IN ('name', 'price') AS needs_fill
FROM (SELECT dataset, COLUMNS(* EXCLUDE (dataset)) IS NULL FROM listings)
    UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (dataset))))
GROUP BY column_name HAVING train_missing > 0 OR score_missing > 0
