SELECT row_number() OVER (ORDER BY sale_id) - 1 AS row_no, sale_id, power, price
FROM train WHERE power BETWEEN 0 AND 300 QUALIFY row_no % 100 = 0
