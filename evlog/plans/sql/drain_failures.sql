-- All stored order failures, oldest first, as latest-version rebuild requests.
WITH ft AS (SELECT * FROM event_failures
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id ORDER BY arrival_seq DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY failed_at, arrival_seq) AS INTEGER) AS position, entity_type, entity_id,
       false AS full_history, []::VARCHAR[] AS targets
FROM ft WHERE entity_type IN ('Core.Order', 'Order')
