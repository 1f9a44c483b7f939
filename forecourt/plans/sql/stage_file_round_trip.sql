SELECT * REPLACE (nullif(not_repaired_damage, '') AS not_repaired_damage) FROM train
