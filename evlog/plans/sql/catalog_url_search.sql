-- Catalog documents with an attachment url containing 'files.example'.
WITH live AS (SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY written_seq DESC) = 1),
docs AS (SELECT entity_id, version, catalog_record AS doc FROM live WHERE catalog_record IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY version DESC) = 1)
SELECT entity_id, version FROM docs
WHERE coalesce(list_bool_or(list_transform(coalesce(doc.attachments, []), lambda a: coalesce(contains(lower(a.url), 'files.example'), false))), false)
