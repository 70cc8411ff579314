-- First page of 10 order documents by version descending, with the total.
WITH live AS (SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY written_seq DESC) = 1),
docs AS (SELECT entity_id, version, order_record AS doc FROM live WHERE order_record IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY version DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY version DESC, entity_id) AS INTEGER) AS position, entity_id, version,
       count(*) OVER () AS total
FROM docs QUALIFY position <= 10
