-- Order documents with the whole word 'b2' in a text field, or that id / status name.
WITH live AS (SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY written_seq DESC) = 1),
docs AS (SELECT entity_id, version, order_record AS doc FROM live WHERE order_record IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY version DESC) = 1)
SELECT entity_id, version FROM docs
WHERE coalesce(list_has_any(list_filter(regexp_split_to_array(lower(doc.customer.email), '[^\p{L}\p{N}]+'), lambda w: length(w) > 0), ['b2']), false) OR coalesce(list_has_any(list_filter(regexp_split_to_array(lower(doc.customer.segment), '[^\p{L}\p{N}]+'), lambda w: length(w) > 0), ['b2']), false) OR coalesce(list_has_any(list_filter(regexp_split_to_array(lower(doc.shippingAddress.city), '[^\p{L}\p{N}]+'), lambda w: length(w) > 0), ['b2']), false) OR coalesce(list_has_any(list_filter(regexp_split_to_array(lower(doc.shippingAddress.country), '[^\p{L}\p{N}]+'), lambda w: length(w) > 0), ['b2']), false)
   OR coalesce(list_bool_or(list_transform(coalesce(doc.tags, []), lambda t: coalesce(list_has_any(list_filter(regexp_split_to_array(lower(t.value), '[^\p{L}\p{N}]+'), lambda w: length(w) > 0), ['b2']), false))), false)
   OR coalesce(list_bool_or(list_transform(coalesce(doc.lineItems, []), lambda x: coalesce(list_has_any(list_filter(regexp_split_to_array(lower(x.sku), '[^\p{L}\p{N}]+'), lambda w: length(w) > 0), ['b2']), false))), false)
   OR coalesce(doc.orderId = 'b2', false)
   OR coalesce(['Draft', 'Submitted', 'Paid', 'Shipped', 'Cancelled'][doc.status + 1] = 'b2', false)
