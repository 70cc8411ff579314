-- Document-store verdict per tracked entity and store.
SELECT s.entity_id, s.entity_type, t.target, s.expected_version, d.stored_version, v.verdict,
       v.verdict IN ('missing', 'stale') AS needs_rebuild
FROM entity_state s CROSS JOIN (VALUES ('DocStore'), ('SearchIndex')) t(target)
LEFT JOIN (SELECT *, true AS found FROM store_versions) d
  ON d.entity_id = s.entity_id AND d.entity_type = s.entity_type AND d.target = t.target
CROSS JOIN LATERAL (SELECT CASE WHEN s.entity_type NOT IN ('Core.Order', 'Core.Catalog') THEN 'skipped'
                                WHEN d.found IS NULL THEN 'missing'
                                WHEN d.stored_version IS NULL OR d.stored_version >= s.expected_version THEN 'ok'
                                ELSE 'stale' END AS verdict) v
