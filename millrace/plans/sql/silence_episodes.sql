, o AS (SELECT machine_id, event_ts, lag(event_ts) OVER (PARTITION BY machine_id ORDER BY event_ts) AS prev FROM signals)
SELECT machine_id, prev AS silent_from, event_ts AS resumed_at, date_diff('microsecond', prev, event_ts) / 60e6 AS silent_minutes
FROM o WHERE event_ts > prev + INTERVAL 1 HOUR
