-- Top 8 shipping countries by orders updated in the default period.
WITH ord AS (
  SELECT occurred_at, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS occurred_date, event_id, event_type,
         entity_id, entity_version, ingest_seq,
         CASE WHEN json_type(p, '$.orderId') = 'VARCHAR' AND regexp_full_match(p ->> '$.orderId', '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(p ->> '$.orderId') ELSE '00000000-0000-0000-0000-000000000000' END AS order_id,
         CASE WHEN json_type(p, '$.version') IN ('BIGINT', 'UBIGINT') THEN coalesce(try_cast(p ->> '$.version' AS INTEGER), 0) ELSE 0 END AS version,
         CASE WHEN json_type(p, '$.status') IN ('BIGINT', 'UBIGINT') THEN coalesce(try_cast(p ->> '$.status' AS INTEGER), 0) WHEN json_type(p, '$.status') = 'VARCHAR' THEN CASE lower(p ->> '$.status') WHEN 'draft' THEN 0 WHEN 'submitted' THEN 1 WHEN 'paid' THEN 2 WHEN 'shipped' THEN 3 WHEN 'cancelled' THEN 4 ELSE 0 END ELSE 0 END AS status,
         CASE WHEN json_type(p, '$.customer.customerId') = 'VARCHAR' AND regexp_full_match(p ->> '$.customer.customerId', '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(p ->> '$.customer.customerId') ELSE '00000000-0000-0000-0000-000000000000' END AS customer_id,
         CASE WHEN json_type(p, '$.customer.email') = 'VARCHAR' THEN p ->> '$.customer.email' ELSE '' END AS customer_email,
         CASE WHEN json_type(p, '$.customer.segment') = 'VARCHAR' THEN p ->> '$.customer.segment' ELSE '' END AS customer_segment,
         CASE WHEN json_type(p, '$.shippingAddress.city') = 'VARCHAR' THEN p ->> '$.shippingAddress.city' ELSE '' END AS shipping_city,
         CASE WHEN json_type(p, '$.shippingAddress.country') = 'VARCHAR' THEN p ->> '$.shippingAddress.country' ELSE '' END AS shipping_country,
         CASE WHEN json_type(p, '$.lineItems') = 'ARRAY' AND json_type(p, '$.lineItems[0].unitPrice.currency') = 'VARCHAR'
              THEN p ->> '$.lineItems[0].unitPrice.currency' ELSE '' END AS currency,
         CAST(len(CASE WHEN json_type(p, '$.lineItems') = 'ARRAY' THEN json_extract(p, '$.lineItems[*]') ELSE []::JSON[] END) AS BIGINT) AS line_items_count,
         CAST(coalesce(list_sum(list_transform(CASE WHEN json_type(p, '$.lineItems') = 'ARRAY' THEN json_extract(p, '$.lineItems[*]') ELSE []::JSON[] END, lambda x: CASE WHEN json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN coalesce(try_cast(x ->> '$.quantity' AS BIGINT), 0) ELSE 0 END)), 0) AS BIGINT) AS items_quantity_total,
         CAST(coalesce(list_sum(list_transform(CASE WHEN json_type(p, '$.lineItems') = 'ARRAY' THEN json_extract(p, '$.lineItems[*]') ELSE []::JSON[] END, lambda x: (CASE WHEN json_type(x, '$.unitPrice.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(x ->> '$.unitPrice.amount' AS DOUBLE) ELSE 0 END) * (CASE WHEN json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN coalesce(try_cast(x ->> '$.quantity' AS BIGINT), 0) ELSE 0 END))), 0) AS DOUBLE) AS order_total_amount,
         CAST(len(CASE WHEN json_type(p, '$.tags') = 'ARRAY' THEN json_extract(p, '$.tags[*]') ELSE []::JSON[] END) AS BIGINT) AS tags_count
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE '{}' END AS p FROM (SELECT * FROM change_log WHERE occurred_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
        WHERE entity_type IN ('Core.Order', 'Order'))),
snap_o AS (
  SELECT order_id, version, occurred_at AS updated_at, status, customer_segment, shipping_country,
         order_total_amount, items_quantity_total FROM ord
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC, ingest_seq DESC) = 1)
SELECT CASE WHEN length(shipping_country) = 0 THEN 'Unknown' ELSE shipping_country END AS bucket_key,
       CASE WHEN length(shipping_country) = 0 THEN 'Unknown' ELSE shipping_country END AS label,
       CAST(count(*) AS DOUBLE) AS value
FROM snap_o WHERE updated_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00'
GROUP BY ALL ORDER BY value DESC, bucket_key LIMIT 8
