-- Highest version seen per entity.
SELECT entity_type, entity_id, max(version) AS version FROM thin_events GROUP BY ALL
