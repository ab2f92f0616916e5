, wo AS (SELECT * FROM events WHERE source = 'cmms_work_order' AND work_order_id IS NOT NULL),
latest AS (SELECT * FROM wo QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY event_ts DESC, ingestion_ts DESC, event_id DESC) = 1),
agg AS (SELECT work_order_id, count(*) AS reports, min(event_ts) FILTER (WHERE status = 'open') AS first_open_ts
        FROM wo GROUP BY work_order_id)
SELECT l.work_order_id, l.machine_id, l.status, a.reports, a.first_open_ts FROM latest l JOIN agg a USING (work_order_id)
