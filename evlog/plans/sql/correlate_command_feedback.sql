-- Each command matched to the earliest visible-or-failure notification within 30 s.
WITH hits AS (
  SELECT c.command_id, f.at, f.success = false AS failure FROM commands c JOIN feedback f
    ON f.correlation_id = c.correlation_id AND length(trim(f.correlation_id)) > 0
   AND f.at >= c.issued_at AND epoch_us(f.at) <= epoch_us(c.issued_at) + 30000000
   AND (f.event_type IN ('read.view.created', 'read.view.updated') OR f.success = false)),
first AS (SELECT command_id, "at", failure FROM hits
          QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY "at", NOT failure) = 1)
SELECT c.command_id, CASE WHEN f.command_id IS NULL THEN 'timeout' WHEN f.failure THEN 'failed' ELSE 'visible' END AS outcome,
       f.at AS matched_at
FROM commands c LEFT JOIN first f USING (command_id)
