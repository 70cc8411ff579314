-- First delivery of every event id.
SELECT event_id, entity_id, entity_type, event_type, occurred_at, targets, version, arrival_seq
FROM thin_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1
