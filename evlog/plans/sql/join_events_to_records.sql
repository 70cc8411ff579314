-- Messages paired with the live record of the same key.
WITH live AS (
  SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY written_seq DESC) = 1)
SELECT t.arrival_seq, t.event_id, t.entity_type, t.entity_id, t.version, l.written_seq
FROM thin_events t JOIN live l USING (entity_type, entity_id, version)
WHERE (l.order_record IS NOT NULL OR l.catalog_record IS NOT NULL)
