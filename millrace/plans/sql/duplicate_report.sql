, raw_checked AS (
  SELECT p.*,
         (p.event_id IS NULL OR p.event_id = '' OR p.machine_id IS NULL OR p.machine_id = ''
          OR p.source IS NULL OR p.source NOT IN ('machine_signal', 'machine_metadata', 'cmms_work_order')
          OR NOT coalesce(regexp_full_match(p.event_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                          AND TRY_CAST(regexp_replace(p.event_ts, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) IS NOT NULL, false)
          OR NOT coalesce(regexp_full_match(p.ingestion_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                          AND TRY_CAST(regexp_replace(p.ingestion_ts, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) IS NOT NULL, false)
          OR (p.source = 'machine_signal' AND (p.metric IS NULL OR p.metric = ''
              OR NOT coalesce(isfinite(TRY_CAST(p.value AS DOUBLE)), false)))) AS failed
  FROM plant_events p
)
SELECT event_id, count(*) AS rows,
       count(DISTINCT (event_id, source, machine_id, sensor_id, event_ts, ingestion_ts, metric, value, unit,
                       factory_id, line_id, work_order_id, status, machine_type, priority)) AS distinct_rows,
       count(DISTINCT feed_file) AS files, count(*) FILTER (WHERE NOT failed) AS valid_rows
FROM raw_checked
WHERE event_id IS NOT NULL AND event_id <> ''
GROUP BY event_id HAVING count(*) > 1
