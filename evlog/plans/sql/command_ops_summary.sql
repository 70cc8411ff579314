-- Per command type: started, succeeded, failed, average latency and achieved rate.
SELECT command_type, count(*) AS started, count(*) FILTER (WHERE ok) AS succeeded,
       count(*) FILTER (WHERE NOT ok) AS failed,
       coalesce(avg((epoch_us(finished_at) - epoch_us(issued_at)) / 1000.0), 0) AS avg_latency_ms,
       CASE WHEN max(issued_at) > min(issued_at)
            THEN count(*) / ((epoch_us(max(issued_at)) - epoch_us(min(issued_at))) / 1000000.0) ELSE 0 END AS rate_per_second
FROM commands GROUP BY command_type
