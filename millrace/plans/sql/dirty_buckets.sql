SELECT DISTINCT machine_id, metric, date_trunc('hour', event_ts) AS hour_start
FROM signals
WHERE ingestion_ts >= (SELECT max(ingestion_ts) FROM signals) - INTERVAL 2 HOUR
