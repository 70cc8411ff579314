-- Versions 1..expected the log store lacks, per tracked entity.
WITH logv AS (SELECT DISTINCT entity_id, CASE WHEN entity_type IN ('Core.Order', 'Order') THEN 'order' WHEN entity_type IN ('Core.Catalog', 'Catalog') THEN 'catalog' END AS kind, entity_version FROM change_log
  WHERE entity_type IN ('Core.Order', 'Order', 'Core.Catalog', 'Catalog'))
SELECT s.entity_id, s.entity_type, CAST(g.v AS INTEGER) AS missing_version
FROM entity_state s, generate_series(1, s.expected_version) g(v)
WHERE NOT EXISTS (SELECT 1 FROM logv l WHERE l.entity_id = s.entity_id AND l.kind = CASE WHEN s.entity_type IN ('Core.Order', 'Order') THEN 'order' WHEN s.entity_type IN ('Core.Catalog', 'Catalog') THEN 'catalog' END
                  AND l.entity_version = g.v)
