-- Top 8 event types by de-duplicated events in the default period.
SELECT event_type AS bucket_key,
       CASE WHEN length(event_type) = 0 THEN 'Unknown' WHEN event_type IN ('Core.Order', 'Order') THEN 'Orders'
            WHEN event_type IN ('Core.Catalog', 'Catalog') THEN 'Catalogs' ELSE event_type END AS label,
       count(*) AS value
FROM (SELECT * FROM (SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, entity_version ORDER BY ingest_seq DESC) = 1) WHERE occurred_at BETWEEN TIMESTAMPTZ '2026-02-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00')
GROUP BY ALL ORDER BY value DESC, bucket_key LIMIT 8
