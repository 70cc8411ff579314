-- Record id and version of each payload; parsed = the payload is one JSON object.
SELECT ingest_seq, event_id, parsed,
       CASE WHEN parsed THEN coalesce(
         CASE WHEN json_type(p, '$.orderId') = 'VARCHAR' THEN p ->> '$.orderId' END,
         CASE WHEN json_type(p, '$.catalogId') = 'VARCHAR' THEN p ->> '$.catalogId' END) END AS record_id,
       CASE WHEN parsed AND json_type(p, '$.version') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(p ->> '$.version' AS INTEGER) END AS record_version
FROM (SELECT *,
             CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS parsed,
             CASE WHEN json_valid(payload) THEN payload ELSE '{}' END AS p
      FROM change_log)
