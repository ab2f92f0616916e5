, m AS (SELECT DISTINCT machine_id FROM events),
p AS (SELECT machine_id, line_id, factory_id FROM events WHERE source = 'machine_metadata'
      QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY event_ts DESC, ingestion_ts DESC, event_id DESC) = 1),
l AS (SELECT machine_id, max(event_ts) AS last_signal_ts FROM signals GROUP BY machine_id),
r AS (SELECT machine_id, avg(value) AS recent_vibration FROM signals
      WHERE metric = 'vibration' AND event_ts >= TIMESTAMP '2026-03-16 00:00:00' - INTERVAL 24 HOUR GROUP BY machine_id),
o AS (SELECT machine_id, count(DISTINCT work_order_id) AS n FROM events
      WHERE source = 'cmms_work_order' AND status = 'open' AND priority = 'high' GROUP BY machine_id)
SELECT m.machine_id, p.line_id, p.factory_id, l.last_signal_ts,
       l.last_signal_ts < TIMESTAMP '2026-03-16 00:00:00' - INTERVAL 1 HOUR AS silent,
       r.recent_vibration, coalesce(o.n, 0) AS open_high_orders
FROM m LEFT JOIN p USING (machine_id) LEFT JOIN l USING (machine_id) LEFT JOIN r USING (machine_id) LEFT JOIN o USING (machine_id)
