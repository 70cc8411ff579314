-- Events per (entity type, event type, UTC minute) over the de-duplicated log.
SELECT entity_type, event_type, date_trunc('minute', occurred_at AT TIME ZONE 'UTC') AS minute, count(*) AS events
FROM (SELECT * FROM change_log
      QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, entity_version ORDER BY ingest_seq DESC) = 1)
GROUP BY ALL
