-- Stored events of which no message is in the change feed.
WITH first AS (SELECT * FROM domain_events
               QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY occurred_at, event_id) = 1)
SELECT event_id, entity_type, entity_id, version, event_type, date_trunc('milliseconds', occurred_at) AS occurred_at,
       NOT EXISTS (SELECT 1 FROM thin_events t WHERE t.entity_type = f.entity_type AND t.entity_id = f.entity_id AND t.version > f.version) AS trailing
FROM first f ANTI JOIN thin_events t ON t.entity_type = f.entity_type AND t.entity_id = f.entity_id AND t.version = f.version
