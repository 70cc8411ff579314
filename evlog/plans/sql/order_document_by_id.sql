-- The current document of the order with the most archived versions.
WITH live AS (SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY written_seq DESC) = 1),
docs AS (SELECT entity_id, version, order_record AS doc FROM live WHERE order_record IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY version DESC) = 1)
SELECT entity_id, version, doc.status AS status, doc.customer.email AS customer_email,
       CAST(coalesce(len(doc.lineItems), 0) AS INTEGER) AS line_items
FROM docs ORDER BY version DESC, entity_id LIMIT 1
