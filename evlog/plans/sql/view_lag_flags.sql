-- DocStore documents behind the version tracker.
SELECT d.entity_id, d.entity_type, d.stored_version AS view_version,
       CAST(coalesce(t.stored_version, 0) AS INTEGER) AS tracked_version,
       coalesce(t.stored_version, 0) > coalesce(d.stored_version, 0) AS is_rebuilding
FROM store_versions d LEFT JOIN store_versions t
  ON t.target = 'VersionTracker' AND t.entity_type = d.entity_type AND t.entity_id = d.entity_id
WHERE d.target = 'DocStore'
