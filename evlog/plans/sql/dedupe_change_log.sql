-- Last inserted copy per event identity, with its UTC date.
SELECT event_id, event_type, occurred_at, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS occurred_date,
       entity_id, entity_type, entity_version, payload, ingest_seq
FROM change_log
QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, entity_version ORDER BY ingest_seq DESC) = 1
