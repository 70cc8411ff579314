-- Per key in insert order: faulted by an unreadable row, healed by a readable creation event.
WITH r AS (SELECT DISTINCT ingest_seq, entity_type, entity_id, event_type,
             NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_error,
             ends_with(event_type, 'Created') AS is_reset
           FROM change_log),
m AS (SELECT *, last_value(CASE WHEN is_error THEN true WHEN is_reset THEN false END IGNORE NULLS)
          OVER (PARTITION BY entity_type, entity_id ORDER BY ingest_seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS faulted FROM r)
SELECT ingest_seq, entity_type, entity_id,
       CASE WHEN NOT coalesce(faulted, false) THEN CASE WHEN is_error THEN 'faulted' ELSE 'ok' END
            WHEN is_reset THEN CASE WHEN is_error THEN 'faulted' ELSE 'ok' END
            ELSE 'skipped' END AS state
FROM m
