-- The newest readable payload of every key that the record archive has never held.
WITH log AS (SELECT 'Core.' || replace(entity_type, 'Core.', '') AS entity_type, entity_id, entity_version AS version, ingest_seq, payload FROM change_log
             WHERE entity_type IN ('Order', 'Catalog', 'Core.Order', 'Core.Catalog')),
     held AS (SELECT 'Core.' || replace(entity_type, 'Core.', '') AS entity_type, entity_id, version FROM entity_records)
SELECT entity_type, entity_id, version, max(ingest_seq) AS ingest_seq, arg_max(payload, ingest_seq) AS payload
FROM log ANTI JOIN held USING (entity_type, entity_id, version)
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' GROUP BY ALL
