-- Age of every message against the default now, and its path.
SELECT arrival_seq, event_id, (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(occurred_at)) / 1000000.0 AS age_seconds,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(occurred_at) > 60000000) THEN 'archive' ELSE 'recent' END AS path
FROM thin_events
