-- Events reusing an (entity, version), with the first writer kept.
SELECT event_id, entity_id, version, kept_event_id FROM (
  SELECT *, first_value(event_id) OVER (PARTITION BY entity_id, version ORDER BY occurred_at, event_id) AS kept_event_id,
         row_number() OVER (PARTITION BY entity_id, version ORDER BY occurred_at, event_id) AS rn
  FROM domain_events) WHERE rn > 1
