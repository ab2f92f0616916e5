, wo AS (SELECT * FROM events WHERE source = 'cmms_work_order' AND work_order_id IS NOT NULL),
op AS (SELECT work_order_id, machine_id, event_ts AS opened FROM wo WHERE status = 'open'
       QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY event_ts, event_id) = 1),
o AS (SELECT op.work_order_id, op.machine_id, opened, min(wo.event_ts) AS closed FROM op JOIN wo
      ON wo.work_order_id = op.work_order_id AND wo.status = 'closed' AND wo.event_ts >= opened GROUP BY ALL),
v AS (SELECT machine_id, event_ts, value FROM signals WHERE metric = 'vibration'),
b AS (SELECT work_order_id, count(value) AS n, avg(value) AS a FROM o LEFT JOIN v
      ON v.machine_id = o.machine_id AND event_ts >= opened - INTERVAL 24 HOUR AND event_ts < opened GROUP BY ALL),
c AS (SELECT work_order_id, count(value) AS n, avg(value) AS a FROM o LEFT JOIN v
      ON v.machine_id = o.machine_id AND event_ts >= closed AND event_ts < closed + INTERVAL 24 HOUR GROUP BY ALL)
SELECT work_order_id, machine_id, opened, closed, b.n AS samples_before, b.a AS avg_before,
       c.n AS samples_after, c.a AS avg_after, c.a / nullif(b.a, 0) AS ratio
FROM o JOIN b USING (work_order_id) JOIN c USING (work_order_id)
