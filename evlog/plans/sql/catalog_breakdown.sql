-- Top 8 countries by catalog entries updated in the default period.
WITH cat AS (
  SELECT occurred_at, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS occurred_date, event_id, event_type,
         entity_id, entity_version, ingest_seq,
         CASE WHEN json_type(p, '$.catalogId') = 'VARCHAR' AND regexp_full_match(p ->> '$.catalogId', '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(p ->> '$.catalogId') ELSE '00000000-0000-0000-0000-000000000000' END AS catalog_id,
         CASE WHEN json_type(p, '$.name') = 'VARCHAR' THEN p ->> '$.name' ELSE '' END AS name,
         CASE WHEN json_type(p, '$.version') IN ('BIGINT', 'UBIGINT') THEN coalesce(try_cast(p ->> '$.version' AS INTEGER), 0) ELSE 0 END AS version,
         CASE WHEN json_type(p, '$.address.city') = 'VARCHAR' THEN p ->> '$.address.city' ELSE '' END AS address_city,
         CASE WHEN json_type(p, '$.address.country') = 'VARCHAR' THEN p ->> '$.address.country' ELSE '' END AS address_country,
         CAST(len(CASE WHEN json_type(p, '$.attachments') = 'ARRAY' THEN json_extract(p, '$.attachments[*]') ELSE []::JSON[] END) AS BIGINT) AS attachments_count
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE '{}' END AS p FROM (SELECT * FROM change_log WHERE occurred_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
        WHERE entity_type IN ('Core.Catalog', 'Catalog'))),
snap_c AS (
  SELECT catalog_id, version, occurred_at AS updated_at, address_country, attachments_count FROM cat
  QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY version DESC, ingest_seq DESC) = 1)
SELECT CASE WHEN length(address_country) = 0 THEN 'Unknown' ELSE address_country END AS bucket_key,
       CAST(count(*) AS DOUBLE) AS value
FROM snap_c WHERE updated_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00'
GROUP BY ALL ORDER BY value DESC, bucket_key LIMIT 8
