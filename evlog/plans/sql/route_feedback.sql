-- One row per notification and destination group.
SELECT correlation_id, user_id, event_type, "at", destination FROM (
  SELECT *, CASE WHEN length(entity_type) > 0 AND length(entity_id) > 0 AND version > 1
                 THEN 'entity:' || entity_type || ':' || entity_id END AS d1,
            CASE WHEN length(coalesce(correlation_id, '')) > 0 THEN 'corr:' || correlation_id ELSE 'user:' || user_id END AS d2
  FROM feedback WHERE user_id IS NOT NULL AND user_id <> '')
CROSS JOIN LATERAL (SELECT unnest(list_filter([d1, d2], lambda x: x IS NOT NULL)) AS destination)
