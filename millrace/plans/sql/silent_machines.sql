SELECT machine_id, max(event_ts) AS last_signal_ts
FROM signals
GROUP BY machine_id
HAVING max(event_ts) < TIMESTAMP '2026-03-16 00:00:00' - INTERVAL 1 HOUR
