-- The 100 oldest open tracked entities, in order.
SELECT CAST(row_number() OVER (ORDER BY last_event_at, entity_id, entity_type) AS INTEGER) AS position,
       entity_id, entity_type, expected_version
FROM entity_state WHERE reconciled_at IS NULL
QUALIFY position <= 100
