-- Undispatched failures grouped per entity and history mode.
SELECT entity_id, entity_type, full_history, list_sort(list(DISTINCT failed_target)) AS failed_targets,
       count(*) AS failures, min(failed_at) AS first_failed_at
FROM reconcile_failures WHERE dispatched_at IS NULL GROUP BY ALL
