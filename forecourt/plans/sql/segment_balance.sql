SELECT scheme, count(*) AS n_segments, count(*) FILTER (n < 100) AS n_tiny,
    first(segment ORDER BY n DESC, segment) AS largest_segment, max(n) AS largest_size,
    first(segment ORDER BY n, segment) AS smallest_segment, min(n) AS smallest_size,
    min(n) / max(n) AS size_ratio, size_ratio > 0.3 AS is_balanced,
    stddev_samp(n) / avg(n) AS size_cv, coalesce(size_cv < 0.5, false) AS is_even
FROM (SELECT scheme, segment, count(*) AS n FROM train JOIN scheme_labels USING (sale_id) GROUP BY ALL)
GROUP BY scheme
