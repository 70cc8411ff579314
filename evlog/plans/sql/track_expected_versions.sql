-- The expected-version table after merging the change feed.
WITH m AS (SELECT entity_id, entity_type, max(version) AS m, arg_max(occurred_at, (version, occurred_at)) AS m_at
           FROM thin_events WHERE entity_id NOT IN ('', '00000000-0000-0000-0000-000000000000') GROUP BY ALL)
SELECT coalesce(s.entity_id, m.entity_id) AS entity_id, coalesce(s.entity_type, m.entity_type) AS entity_type,
       greatest(s.expected_version, m.m) AS expected_version,
       CASE WHEN m.m IS NOT NULL AND (s.expected_version IS NULL OR m.m > s.expected_version) THEN m.m_at
            ELSE s.last_event_at END AS last_event_at,
       CASE WHEN m.m IS NOT NULL THEN NULL ELSE s.reconciled_at END AS reconciled_at
FROM entity_state s FULL JOIN m ON m.entity_id = s.entity_id AND m.entity_type = s.entity_type
