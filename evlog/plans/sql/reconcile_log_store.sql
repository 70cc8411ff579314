-- Log-store verdict per tracked entity.
WITH logv AS (SELECT DISTINCT entity_id, CASE WHEN entity_type IN ('Core.Order', 'Order') THEN 'order' WHEN entity_type IN ('Core.Catalog', 'Catalog') THEN 'catalog' END AS kind, entity_version FROM change_log
  WHERE entity_type IN ('Core.Order', 'Order', 'Core.Catalog', 'Catalog')), summary AS (SELECT entity_id, kind, max(entity_version) AS mx, count(*) AS n FROM logv GROUP BY ALL)
SELECT s.entity_id, s.entity_type, s.expected_version, m.mx AS log_max_version, coalesce(m.n, 0) AS log_versions,
       v.verdict, v.verdict <> 'consistent' AS full_history
FROM entity_state s LEFT JOIN summary m ON m.entity_id = s.entity_id AND m.kind = CASE WHEN s.entity_type IN ('Core.Order', 'Order') THEN 'order' WHEN s.entity_type IN ('Core.Catalog', 'Catalog') THEN 'catalog' END
CROSS JOIN LATERAL (SELECT CASE WHEN m.mx IS NULL THEN 'missing' WHEN m.mx < s.expected_version THEN 'behind'
                                WHEN m.n < m.mx THEN 'gap' ELSE 'consistent' END AS verdict) v
