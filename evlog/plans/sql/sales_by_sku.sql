-- Orders, units and gross value per article and currency over all current orders.
WITH live AS (SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY written_seq DESC) = 1),
docs AS (SELECT entity_id, version, order_record AS doc FROM live WHERE order_record IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY version DESC) = 1),
items AS (SELECT entity_id, unnest(doc.lineItems) AS i FROM docs)
SELECT i.sku AS sku, i.unitPrice.currency AS currency, count(DISTINCT entity_id) AS orders, coalesce(sum(i.quantity), 0) AS units,
       coalesce(sum(CAST(i.quantity AS DECIMAL(18, 0)) * i.unitPrice.amount), 0) AS gross
FROM items WHERE i IS NOT NULL GROUP BY ALL
