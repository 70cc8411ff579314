-- Newest dead-letter arrival per entity, with the number of arrivals.
SELECT entity_type, entity_id, arrival_seq, failed_event_type, failed_at, error_message, stack_trace, n AS failures
FROM (SELECT *, count(*) OVER (PARTITION BY entity_type, entity_id) AS n FROM event_failures)
QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id ORDER BY arrival_seq DESC) = 1
