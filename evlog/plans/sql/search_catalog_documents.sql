-- First ten catalog entries by falling name that hold 'nor' in a field, a file name or a url.
WITH live AS (SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY written_seq DESC) = 1),
docs AS (SELECT entity_id, version, catalog_record AS doc FROM live WHERE catalog_record IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY version DESC) = 1),
texts AS (SELECT *, [doc.catalogId, doc.name, doc.description, doc.address.street, doc.address.city, doc.address.country] AS own,
                 coalesce(doc.attachments, []) AS files FROM docs),
hits AS (SELECT entity_id, version, doc.name AS name FROM texts
         WHERE len(list_filter(own, lambda t: contains(lower(t), 'nor'))) > 0
            OR len(list_filter(files, lambda f: contains(lower(f.fileName), 'nor') OR contains(lower(f.url), 'nor'))) > 0)
SELECT CAST(row_number() OVER (ORDER BY name DESC NULLS LAST, entity_id) AS INTEGER) AS position, entity_id, version, name, count(*) OVER () AS total
FROM hits QUALIFY position <= 10
