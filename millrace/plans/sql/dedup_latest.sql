SELECT event_id, source, machine_id, sensor_id, event_ts, ingestion_ts, metric, value, unit,
       factory_id, line_id, work_order_id, status, machine_type, priority
FROM valid
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_ts DESC, feed_file ASC, line_no ASC) = 1
