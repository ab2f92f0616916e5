SELECT s.machine_id, s.metric, date_trunc('hour', e.event_ts) AS hour_start, c.base_unit, count(*) AS sample_count,
       avg(e.value * c.factor + c."offset") AS avg_value, min(e.value * c.factor + c."offset") AS min_value,
       max(e.value * c.factor + c."offset") AS max_value, max(e.event_ts) AS last_event_ts
FROM signals s JOIN events e USING (event_id) LEFT JOIN unit_conversions c ON c.metric = e.metric AND c.unit = e.unit
GROUP BY ALL
