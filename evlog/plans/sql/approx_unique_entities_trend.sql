-- Exact distinct entities per UTC day and entity type (the estimate must stay within 5%).
SELECT date_trunc('day', occurred_at AT TIME ZONE 'UTC') AS day, entity_type, count(DISTINCT entity_id) AS entities
FROM (SELECT * FROM (SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, entity_version ORDER BY ingest_seq DESC) = 1) WHERE occurred_at BETWEEN TIMESTAMPTZ '2026-02-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00')
GROUP BY ALL
