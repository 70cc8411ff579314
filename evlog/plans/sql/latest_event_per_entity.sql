-- Newest event per entity: highest version, then earliest time and smallest id.
SELECT entity_type, entity_id, version, event_id, event_type, occurred_at FROM domain_events
QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id ORDER BY version DESC, occurred_at, event_id) = 1
