-- Kind of every stored event by its $type, or why it cannot be decoded.
SELECT event_id, entity_id, version, CASE WHEN reason IS NULL THEN t END AS kind, reason AS reject_reason FROM (
  SELECT *, CASE WHEN NOT obj THEN 'unparsable'
                 WHEN json_type(p, '$."$type"') IS NULL THEN 'missing type'
                 WHEN t IS NULL OR t NOT IN ('OrderCreated', 'OrderCustomerEmailChanged', 'OrderShippingAddressChanged', 'OrderLineItemAdded', 'OrderLineItemRemoved', 'OrderStatusChanged', 'OrderTagAdded', 'OrderTagRemoved', 'CatalogCreated', 'CatalogNameChanged', 'CatalogDescriptionChanged', 'CatalogAddressChanged', 'CatalogAttachmentAdded', 'CatalogAttachmentRemoved', 'CatalogAttachmentUpdated') THEN 'unknown type' END AS reason
  FROM (SELECT *, CASE WHEN json_type(p, '$."$type"') = 'VARCHAR' THEN p ->> '$."$type"' END AS t FROM (
    SELECT *, CASE WHEN json_valid(event_data) THEN json_type(event_data) = 'OBJECT' ELSE false END AS obj,
              CASE WHEN json_valid(event_data) THEN event_data ELSE '{}' END AS p
    FROM domain_events)))
