-- Open rebuild requests expanded into the events to resend.
WITH first AS (SELECT * FROM domain_events
  QUALIFY row_number() OVER (PARTITION BY entity_id, version ORDER BY occurred_at, event_id) = 1),
req AS (SELECT entity_type, entity_id, full_history, list_sort(list(DISTINCT failed_target)) AS targets
        FROM reconcile_failures WHERE dispatched_at IS NULL GROUP BY ALL),
mx AS (SELECT entity_type, entity_id, max(version) AS mx FROM first GROUP BY ALL)
SELECT r.entity_type, r.entity_id, r.full_history,
       CASE WHEN r.targets = ['VersionTracker'] THEN []::VARCHAR[] ELSE r.targets END AS targets,
       f.version, f.event_id, 'resend' AS outcome
FROM req r JOIN mx m USING (entity_type, entity_id) JOIN first f USING (entity_type, entity_id)
WHERE (r.full_history OR f.version = m.mx) AND NOT (r.targets = ['VersionTracker'] AND NOT r.full_history)
UNION ALL
SELECT r.entity_type, r.entity_id, r.full_history, r.targets, NULL, NULL, 'NOT_FOUND'
FROM req r WHERE NOT EXISTS (SELECT 1 FROM mx m WHERE m.entity_type = r.entity_type AND m.entity_id = r.entity_id)
