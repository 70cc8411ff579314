-- Tier answering each message: recent (two newest live versions) unless stale, else archive.
WITH live AS (
  SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY written_seq DESC) = 1), keys AS (SELECT entity_type, entity_id, version FROM live WHERE (order_record IS NOT NULL OR catalog_record IS NOT NULL)),
recent AS (SELECT * FROM keys QUALIFY dense_rank() OVER (PARTITION BY entity_type, entity_id ORDER BY version DESC) <= 2)
SELECT t.arrival_seq, t.event_id, (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(occurred_at) > 60000000) AS stale,
       CASE WHEN NOT (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(occurred_at) > 60000000) AND r.version IS NOT NULL THEN 'recent'
            WHEN k.version IS NOT NULL THEN 'archive' END AS tier
FROM thin_events t
LEFT JOIN recent r USING (entity_type, entity_id, version)
LEFT JOIN keys k USING (entity_type, entity_id, version)
