, dirty AS (
  SELECT DISTINCT machine_id, metric, date_trunc('hour', event_ts) AS hour_start FROM signals
  WHERE ingestion_ts >= (SELECT max(ingestion_ts) FROM signals) - INTERVAL 2 HOUR
)
SELECT s.event_id, s.machine_id, s.metric, date_trunc('hour', s.event_ts) AS hour_start, s.event_ts, s.ingestion_ts, s.value
FROM signals s JOIN dirty d ON s.machine_id = d.machine_id AND s.metric = d.metric AND date_trunc('hour', s.event_ts) = d.hour_start
