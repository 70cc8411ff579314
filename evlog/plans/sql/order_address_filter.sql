-- Orders shipped to Germany or Finland whose customer is known.
WITH live AS (SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY written_seq DESC) = 1),
docs AS (SELECT entity_id, version, order_record AS doc FROM live WHERE order_record IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY version DESC) = 1)
SELECT entity_id, version FROM docs
WHERE doc.shippingAddress.country IN ('Germany', 'Finland') AND doc.customer.customerId IS NOT NULL
