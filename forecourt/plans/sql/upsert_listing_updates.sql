SELECT *, NULL::BIGINT AS update_id, 'kept' AS outcome FROM train ANTI JOIN updates USING (sale_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, arrived_at), IF(sale_id IN (SELECT sale_id FROM train), 'updated', 'inserted') AS outcome
FROM updates
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
