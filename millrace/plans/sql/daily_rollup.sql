, full_rollup AS (
  SELECT machine_id, metric, hour_start, sample_count, avg_value, min_value, max_value, last_event_ts FROM signal_hourly h
  WHERE NOT EXISTS (SELECT 1 FROM hourly f WHERE f.machine_id = h.machine_id AND f.metric = h.metric AND f.hour_start = h.hour_start)
  UNION ALL SELECT * FROM hourly
)
SELECT machine_id, metric, CAST(hour_start AS DATE) AS day, sum(sample_count) AS sample_count,
       sum(avg_value * sample_count) FILTER (WHERE avg_value IS NOT NULL)
         / sum(sample_count) FILTER (WHERE avg_value IS NOT NULL) AS avg_value,
       min(min_value) AS min_value, max(max_value) AS max_value, max(last_event_ts) AS last_event_ts, count(*) AS hours
FROM full_rollup GROUP BY ALL
