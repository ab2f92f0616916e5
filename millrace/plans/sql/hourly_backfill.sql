, fresh AS (
  SELECT machine_id, metric, date_trunc('hour', event_ts) AS hour_start,
         count(*) AS sample_count, avg(value) AS avg_value, min(value) AS min_value,
         max(value) AS max_value, max(event_ts) AS last_event_ts
  FROM signals
  GROUP BY ALL
)
SELECT machine_id, metric, hour_start, sample_count, avg_value, min_value, max_value, last_event_ts, created_at
FROM signal_hourly h
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.machine_id = h.machine_id AND f.metric = h.metric AND f.hour_start = h.hour_start)
UNION ALL
SELECT *, CAST(NULL AS TIMESTAMP) FROM fresh
