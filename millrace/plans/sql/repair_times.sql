, wo AS (SELECT * FROM events WHERE source = 'cmms_work_order' AND work_order_id IS NOT NULL),
op AS (SELECT work_order_id, event_ts AS opened, machine_id, priority FROM wo WHERE status = 'open'
       QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY event_ts, event_id) = 1),
cl AS (SELECT op.work_order_id, min(wo.event_ts) AS closed FROM op JOIN wo
       ON wo.work_order_id = op.work_order_id AND wo.status = 'closed' AND wo.event_ts >= op.opened
       GROUP BY op.work_order_id)
SELECT machine_id, priority, count(*) AS orders,
       avg(date_diff('microsecond', opened, closed) / 3600e6) AS mean_hours,
       max(date_diff('microsecond', opened, closed) / 3600e6) AS max_hours
FROM op JOIN cl USING (work_order_id)
GROUP BY machine_id, priority
