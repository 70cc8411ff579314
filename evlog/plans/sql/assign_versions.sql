-- Position of every event in its entity's time order.
SELECT event_id, entity_id, version, assigned_version, assigned_version = version AS matches FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY entity_id ORDER BY occurred_at, event_id) AS INTEGER) AS assigned_version
  FROM domain_events)
