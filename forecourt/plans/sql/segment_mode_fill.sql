SELECT dataset, sale_id, segment, missing_rate, filled_text
FROM stated_damage LEFT JOIN damage_fills USING (segment) WHERE damage IS NULL
