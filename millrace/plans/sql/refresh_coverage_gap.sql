, dirty AS (
  SELECT DISTINCT machine_id, metric, date_trunc('hour', event_ts) AS hour_start FROM signals
  WHERE ingestion_ts >= (SELECT max(ingestion_ts) FROM signals) - INTERVAL 2 HOUR
),
stored AS (SELECT machine_id, metric, hour_start, sample_count, avg_value, min_value, max_value, last_event_ts FROM signal_hourly),
refreshed AS (
  SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM dirty d WHERE d.machine_id = s.machine_id AND d.metric = s.metric AND d.hour_start = s.hour_start)
  UNION ALL SELECT h.* FROM hourly h JOIN dirty d USING (machine_id, metric, hour_start)
),
rebuilt_all AS (
  SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM hourly h WHERE h.machine_id = s.machine_id AND h.metric = s.metric AND h.hour_start = s.hour_start)
  UNION ALL SELECT * FROM hourly
)
SELECT b.machine_id, b.metric, b.hour_start,
       CASE WHEN r.sample_count IS NULL THEN 'missing' ELSE 'stale' END AS status,
       r.sample_count AS refresh_count, b.sample_count AS full_count
FROM rebuilt_all b LEFT JOIN refreshed r USING (machine_id, metric, hour_start)
WHERE r.sample_count IS NULL
   OR r.sample_count <> b.sample_count OR r.min_value IS DISTINCT FROM b.min_value
   OR r.max_value IS DISTINCT FROM b.max_value OR r.last_event_ts IS DISTINCT FROM b.last_event_ts
   OR NOT ((r.avg_value IS NULL AND b.avg_value IS NULL)
           OR coalesce(abs(r.avg_value - b.avg_value) <= 1e-9 * greatest(abs(r.avg_value), abs(b.avg_value)), false))
