SELECT *, CAST(NULL AS TIMESTAMP) AS created_at FROM events WHERE event_ts >= TIMESTAMP '2026-03-09 00:00:00'
