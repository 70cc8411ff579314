-- Per store: tracked entities, healed and stale.
WITH logv AS (SELECT DISTINCT entity_id, CASE WHEN entity_type IN ('Core.Order', 'Order') THEN 'order' WHEN entity_type IN ('Core.Catalog', 'Catalog') THEN 'catalog' END AS kind, entity_version FROM change_log
  WHERE entity_type IN ('Core.Order', 'Order', 'Core.Catalog', 'Catalog')),
cov AS (SELECT s.entity_id, s.entity_type, count(l.entity_version) AS covered FROM entity_state s
        LEFT JOIN logv l ON l.entity_id = s.entity_id AND l.kind = CASE WHEN s.entity_type IN ('Core.Order', 'Order') THEN 'order' WHEN s.entity_type IN ('Core.Catalog', 'Catalog') THEN 'catalog' END
         AND l.entity_version BETWEEN 1 AND s.expected_version GROUP BY ALL),
healed AS (
  SELECT s.entity_id, s.entity_type, 'LogStore' AS target, coalesce(c.covered, 0) >= s.expected_version AS ok
  FROM entity_state s LEFT JOIN cov c USING (entity_id, entity_type)
  UNION ALL
  SELECT s.entity_id, s.entity_type, t.target, coalesce(d.stored_version >= s.expected_version, false)
  FROM entity_state s CROSS JOIN (VALUES ('DocStore'), ('SearchIndex'), ('VersionTracker')) t(target)
  LEFT JOIN store_versions d ON d.entity_id = s.entity_id AND d.entity_type = s.entity_type AND d.target = t.target)
SELECT target, count(*) AS entities, count(*) FILTER (WHERE ok) AS healed, count(*) FILTER (WHERE NOT ok) AS stale
FROM healed GROUP BY target
