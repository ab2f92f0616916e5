, m AS (SELECT * FROM events WHERE source = 'machine_metadata'),
latest AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY event_ts DESC, ingestion_ts DESC, event_id DESC) = 1),
counts AS (SELECT machine_id, count(*) AS metadata_events FROM m GROUP BY machine_id)
SELECT l.machine_id, l.line_id, l.factory_id, l.machine_type, l.event_ts AS as_of_ts, c.metadata_events
FROM latest l JOIN counts c USING (machine_id)
