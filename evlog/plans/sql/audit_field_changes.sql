-- Which fields each live version changed against the live version before it.
WITH live AS (SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY written_seq DESC) = 1),
compared AS (SELECT entity_type, entity_id, version, lag(version) OVER w AS previous_version, [
    CASE WHEN catalog_record.address IS DISTINCT FROM lag(catalog_record.address) OVER w THEN 'address' END,
    CASE WHEN catalog_record.attachments IS DISTINCT FROM lag(catalog_record.attachments) OVER w THEN 'attachments' END,
    CASE WHEN order_record.customer IS DISTINCT FROM lag(order_record.customer) OVER w THEN 'customer' END,
    CASE WHEN catalog_record.description IS DISTINCT FROM lag(catalog_record.description) OVER w THEN 'description' END,
    CASE WHEN order_record.lineItems IS DISTINCT FROM lag(order_record.lineItems) OVER w THEN 'lineItems' END,
    CASE WHEN catalog_record.name IS DISTINCT FROM lag(catalog_record.name) OVER w THEN 'name' END,
    CASE WHEN order_record.shippingAddress IS DISTINCT FROM lag(order_record.shippingAddress) OVER w THEN 'shippingAddress' END,
    CASE WHEN order_record.status IS DISTINCT FROM lag(order_record.status) OVER w THEN 'status' END,
    CASE WHEN order_record.tags IS DISTINCT FROM lag(order_record.tags) OVER w THEN 'tags' END] AS changed
  FROM live WHERE order_record IS NOT NULL OR catalog_record IS NOT NULL
  WINDOW w AS (PARTITION BY entity_type, entity_id ORDER BY version))
SELECT entity_type, entity_id, version, previous_version, list_filter(changed, lambda n: n IS NOT NULL) AS changed_fields
FROM compared WHERE previous_version IS NOT NULL
