-- Change-feed messages meant for DocStore.
SELECT event_id, entity_id, entity_type, event_type, occurred_at, targets, version, arrival_seq
FROM thin_events WHERE (targets IS NULL OR len(targets) = 0 OR list_bool_or(list_transform(targets, lambda x: lower(x) = 'docstore'))) AND entity_id NOT IN ('', '00000000-0000-0000-0000-000000000000')
