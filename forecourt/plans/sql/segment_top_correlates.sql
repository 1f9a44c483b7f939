SELECT segment, column_name, place, feature, n_pairs, r
FROM segment_correlates WHERE column_name IN ('model', 'body_type', 'fuel_type', 'gearbox')
