-- Unified failures plus the 'Order' rows read as a legacy table typed 'Core.Order'.
SELECT arrival_seq, entity_type, entity_id, failed_event_type, failed_at, error_message, stack_trace
FROM event_failures WHERE entity_type IS DISTINCT FROM 'Order'
UNION ALL
SELECT arrival_seq, 'Core.Order', entity_id, failed_event_type, failed_at, error_message, stack_trace
FROM event_failures WHERE entity_type = 'Order'
