, k AS (SELECT feed_file, line_no, unnest(json_keys(body)) AS key_name FROM feed_lines
        WHERE json_valid(body) AND json_type(body) = 'OBJECT')
SELECT key_name, count(DISTINCT (feed_file, line_no)) AS line_count FROM k
WHERE key_name NOT IN ('event_id', 'source', 'machine_id', 'sensor_id', 'event_ts', 'ingestion_ts', 'metric', 'value',
                       'unit', 'factory_id', 'line_id', 'work_order_id', 'status', 'machine_type', 'priority')
GROUP BY key_name
