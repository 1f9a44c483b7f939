PIVOT (SELECT dataset, sale_id, column_name, z FROM scaled_cells)
ON column_name IN (power, kilometer, v_0, v_1, v_2, v_3, v_4, v_5, v_6, v_7, v_8, v_9, v_10, v_11, v_12, v_13, v_14)
USING first(z) GROUP BY dataset, sale_id
