-- Order documents containing the token 'sku-01' in a field or in one line item.
WITH live AS (SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY written_seq DESC) = 1),
docs AS (SELECT entity_id, version, order_record AS doc FROM live WHERE order_record IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY version DESC) = 1)
SELECT entity_id, version FROM docs
WHERE coalesce(contains(lower(doc.orderId), 'sku-01'), false) OR coalesce(contains(lower(doc.customer.email), 'sku-01'), false) OR coalesce(contains(lower(doc.customer.segment), 'sku-01'), false) OR coalesce(contains(lower(doc.shippingAddress.city), 'sku-01'), false) OR coalesce(contains(lower(doc.shippingAddress.country), 'sku-01'), false)
   OR coalesce(list_bool_or(list_transform(coalesce(doc.tags, []), lambda t: coalesce(contains(lower(t.value), 'sku-01'), false))), false)
   OR coalesce(list_bool_or(list_transform(coalesce(doc.lineItems, []), lambda x: coalesce(contains(lower(x.itemId), 'sku-01'), false) OR coalesce(contains(lower(x.sku), 'sku-01'), false))), false)
