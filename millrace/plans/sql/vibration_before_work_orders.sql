, w AS (SELECT event_id, work_order_id, machine_id, event_ts FROM events
        WHERE source = 'cmms_work_order' AND status = 'open' AND priority = 'high'),
v AS (SELECT machine_id, event_ts, value FROM signals WHERE metric = 'vibration')
SELECT w.event_id, w.work_order_id, w.machine_id, w.event_ts, count(v.value) AS samples,
       avg(v.value) AS avg_vibration, max(v.value) AS max_vibration
FROM w LEFT JOIN v ON v.machine_id = w.machine_id AND v.event_ts >= w.event_ts - INTERVAL 24 HOUR AND v.event_ts < w.event_ts
GROUP BY w.event_id, w.work_order_id, w.machine_id, w.event_ts
