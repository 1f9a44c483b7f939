SELECT *, row_number() OVER (ORDER BY round(abs(r), 9) DESC, feature_a, feature_b) AS place
FROM feature_pairs WHERE feature_a < feature_b AND abs(r) > 0.95
