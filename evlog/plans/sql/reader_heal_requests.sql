-- Versions readers saw that the tracker lacks, as latest rebuilds for the tracker.
WITH e AS (SELECT entity_type, entity_id, max(version) AS expected_version FROM feedback
           WHERE event_type IN ('read.view.created', 'read.view.updated')
             AND regexp_full_match(entity_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') AND entity_type IN ('Core.Order', 'Core.Catalog')
           GROUP BY ALL)
SELECT e.entity_type, e.entity_id, e.expected_version, CAST(coalesce(t.stored_version, 0) AS INTEGER) AS tracked_version,
       'VersionTracker' AS target, false AS full_history
FROM e LEFT JOIN store_versions t ON t.target = 'VersionTracker' AND t.entity_type = e.entity_type
  AND t.entity_id = e.entity_id
WHERE e.expected_version > coalesce(t.stored_version, 0)
