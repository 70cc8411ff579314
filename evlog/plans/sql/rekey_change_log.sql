-- Per identity key: rows the event-id keyed table held for it, and the row the identity keyed table keeps.
WITH old AS (
  SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq DESC) = 1),
new AS (
  SELECT * FROM change_log
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, entity_version ORDER BY ingest_seq DESC) = 1),
cnt AS (SELECT entity_type, entity_id, entity_version, count(*) AS old_rows FROM old GROUP BY ALL)
SELECT n.entity_type, n.entity_id, n.entity_version, coalesce(c.old_rows, 0) AS old_rows,
       n.event_id AS kept_event_id, n.ingest_seq AS kept_ingest_seq
FROM new n LEFT JOIN cnt c USING (entity_type, entity_id, entity_version)
