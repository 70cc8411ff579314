-- The 100 oldest undispatched failures grouped into rebuild requests.
WITH taken AS (SELECT * FROM reconcile_failures WHERE dispatched_at IS NULL ORDER BY failed_at, id LIMIT 100)
SELECT entity_id, entity_type, full_history, list_sort(list(DISTINCT failed_target)) AS failed_targets,
       list_sort(list(id)) AS ids
FROM taken GROUP BY ALL
