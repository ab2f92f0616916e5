SELECT sensor_id, machine_id, event_ts AS last_ts FROM signals WHERE sensor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts DESC, event_id DESC) = 1
    AND event_ts < TIMESTAMP '2026-03-16 00:00:00' - INTERVAL 24 HOUR
