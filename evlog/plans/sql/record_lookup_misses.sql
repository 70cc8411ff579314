-- DocStore messages without a live record, as dead letters.
WITH live AS (
  SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY written_seq DESC) = 1), keys AS (SELECT entity_type, entity_id, version FROM live WHERE (order_record IS NOT NULL OR catalog_record IS NOT NULL))
SELECT arrival_seq, entity_type, entity_id, event_type AS failed_event_type, version,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(occurred_at) > 60000000) THEN '[DocStore] Entity not found in long-term cache for stale event'
            ELSE '[DocStore] Entity not found in short-term and long-term caches' END AS reason
FROM thin_events t
WHERE (targets IS NULL OR len(targets) = 0 OR list_bool_or(list_transform(targets, lambda x: lower(x) = 'docstore'))) AND entity_id NOT IN ('', '00000000-0000-0000-0000-000000000000')
  AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.entity_type = t.entity_type AND k.entity_id = t.entity_id
                  AND k.version = t.version)
