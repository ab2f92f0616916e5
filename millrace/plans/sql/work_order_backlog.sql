SELECT machine_id, count(DISTINCT work_order_id) AS open_high_priority_count
FROM events
WHERE source = 'cmms_work_order' AND status = 'open' AND priority = 'high'
GROUP BY machine_id
HAVING count(DISTINCT work_order_id) > 1
