, per AS (
  SELECT sensor_id, machine_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS readings
  FROM signals WHERE sensor_id IS NOT NULL GROUP BY sensor_id, machine_id
)
SELECT sensor_id, machine_id,
       CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY first_ts, machine_id) AS INTEGER) AS position,
       first_ts, last_ts, readings
FROM per
QUALIFY count(*) OVER (PARTITION BY sensor_id) > 1
