-- Order documents with some item priced above 100 and (bound below 5 required absent) none below 5.
WITH live AS (SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY written_seq DESC) = 1),
docs AS (SELECT entity_id, version, order_record AS doc FROM live WHERE order_record IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY version DESC) = 1)
SELECT entity_id, version FROM docs
WHERE coalesce(list_bool_or(list_transform(coalesce(doc.lineItems, []), lambda x: coalesce(x.unitPrice.amount > 100, false))), false)
  AND NOT coalesce(list_bool_or(list_transform(coalesce(doc.lineItems, []), lambda x: coalesce(x.unitPrice.amount < 5, false))), false)
