SELECT dataset, sale_id, column_name, segment, n_donors, by_median AS filled_value FROM segment_fills
