-- How long commands take to become visible, per UTC day and command type.
WITH seen AS (SELECT DISTINCT correlation_id, "at" AS t FROM feedback
              WHERE event_type IN ('read.view.created', 'read.view.updated') AND regexp_matches(correlation_id, '[^\s]')),
     first AS (SELECT c.command_id, min(t) AS t FROM commands c JOIN seen s ON s.correlation_id = c.correlation_id AND t >= issued_at GROUP BY ALL),
     timed AS (SELECT CAST(issued_at AS DATE) AS day, command_type, epoch_us(t) - epoch_us(issued_at) AS us FROM commands LEFT JOIN first USING (command_id))
SELECT day, command_type, count(*) AS commands, count(us) AS visible, count(*) FILTER (us <= 30000000) AS within_30s,
       quantile_disc(us, 0.5) / 1000 AS p50_ms, quantile_disc(us, 0.95) / 1000 AS p95_ms, quantile_disc(us, 0.99) / 1000 AS p99_ms
FROM timed GROUP BY ALL
