-- De-duplicated events of the default period per Sunday week.
SELECT date_trunc('week', (occurred_at AT TIME ZONE 'UTC') + INTERVAL 1 DAY) - INTERVAL 1 DAY AS time, 'total' AS series_key, 'Total' AS label, count(*) AS value
FROM (SELECT * FROM (SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, entity_version ORDER BY ingest_seq DESC) = 1) WHERE occurred_at BETWEEN TIMESTAMPTZ '2026-02-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00')
GROUP BY ALL
