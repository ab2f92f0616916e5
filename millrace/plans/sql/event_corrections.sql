, per_id AS (
  SELECT event_id, count(*) AS valid_copies,
         count(DISTINCT (source, machine_id, sensor_id, event_ts, ingestion_ts, metric, value, unit, factory_id,
                         line_id, work_order_id, status, machine_type, priority)) AS versions,
         count(DISTINCT {'v': value}) AS vals, count(DISTINCT {'t': event_ts}) AS times
  FROM valid GROUP BY event_id
)
SELECT p.event_id, p.valid_copies, p.vals > 1 AS value_changed, p.times > 1 AS event_ts_changed, e.value AS kept_value
FROM per_id p LEFT JOIN events e USING (event_id)
WHERE p.valid_copies >= 2 AND p.versions > 1
