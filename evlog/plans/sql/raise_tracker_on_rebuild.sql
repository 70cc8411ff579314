WITH wanted AS (SELECT DISTINCT entity_type, entity_id FROM reconcile_failures WHERE dispatched_at IS NULL),
now AS (SELECT entity_type, entity_id, max(version) AS version FROM domain_events JOIN wanted USING (entity_type, entity_id) GROUP BY ALL),
tracker AS (SELECT entity_type, entity_id, stored_version FROM store_versions WHERE target = 'VersionTracker')
SELECT entity_type, entity_id, stored_version AS previous_version, greatest(stored_version, version) AS version
FROM tracker FULL JOIN now USING (entity_type, entity_id)
