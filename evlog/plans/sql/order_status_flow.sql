-- Moves between order statuses and the mean time spent before each.
WITH live AS (SELECT * FROM entity_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, version ORDER BY written_seq DESC) = 1),
counted AS (SELECT entity_type, entity_id, version, order_record.status AS status, order_record.occuredAt AS t FROM live
            WHERE order_record.status IS NOT NULL AND order_record.occuredAt IS NOT NULL),
starts AS (SELECT * FROM counted
           QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY entity_type, entity_id ORDER BY version)),
stays AS (SELECT status, lead(status) OVER w AS next, epoch_us(lead(t) OVER w) - epoch_us(t) AS us
          FROM starts WINDOW w AS (PARTITION BY entity_type, entity_id ORDER BY version)),
names AS (SELECT *, ['Draft', 'Submitted', 'Paid', 'Shipped', 'Cancelled'] AS n FROM stays)
SELECT coalesce(CASE WHEN status >= 0 THEN n[status + 1] END, CAST(status AS VARCHAR)) AS from_status,
       CASE WHEN next IS NULL THEN 'Open' ELSE coalesce(CASE WHEN next >= 0 THEN n[next + 1] END, CAST(next AS VARCHAR)) END AS to_status,
       count(*) AS stays, avg(us) / 1e6 AS avg_seconds
FROM names GROUP BY ALL
