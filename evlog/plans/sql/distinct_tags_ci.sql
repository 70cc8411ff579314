-- Added order tags grouped ignoring case: first spelling and number of adds.
WITH tagged AS (
  SELECT *, p ->> '$.tag' AS tag FROM (
    SELECT *, CASE WHEN json_valid(event_data) THEN event_data ELSE '{}' END AS p FROM domain_events)
  WHERE json_type(p) = 'OBJECT' AND json_type(p, '$."$type"') = 'VARCHAR' AND p ->> '$."$type"' = 'OrderTagAdded'
    AND json_type(p, '$.tag') = 'VARCHAR')
SELECT lower(tag) AS tag_key, arg_min(tag, (occurred_at, event_id)) AS tag, count(*) AS adds
FROM tagged WHERE NOT regexp_full_match(tag, '\s*') GROUP BY lower(tag)
