-- Whether each save makes a snapshot due under an interval of 100.
SELECT save_id, any_value(entity_id) AS entity_id, CAST(min(version) - 1 AS INTEGER) AS start_version,
       count(*) AS events, count(*) > 100 - ((min(version) - 1) % 100) AS due
FROM domain_events GROUP BY save_id
