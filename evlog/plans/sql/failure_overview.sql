-- The 10 oldest stored failures: how many were taken and which.
WITH ft AS (SELECT * FROM event_failures
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id ORDER BY arrival_seq DESC) = 1), taken AS (SELECT * FROM ft ORDER BY failed_at, arrival_seq LIMIT 10)
SELECT count(*) AS taken,
       coalesce(list({'entity_type': entity_type, 'entity_id': entity_id, 'failed_at': failed_at}
                     ORDER BY failed_at, arrival_seq), []) AS items
FROM taken
