-- De-duplicated history of the catalog entry with the most log rows.
WITH q AS (SELECT * FROM change_log WHERE entity_type IN ('Core.Catalog', 'Catalog') AND entity_id = (
  SELECT entity_id FROM change_log WHERE entity_type IN ('Core.Catalog', 'Catalog')
  GROUP BY entity_id ORDER BY count(*) DESC, entity_id LIMIT 1))
SELECT entity_version, event_id, event_type, occurred_at, payload FROM q
QUALIFY row_number() OVER (PARTITION BY entity_version ORDER BY ingest_seq DESC) = 1
ORDER BY entity_version
