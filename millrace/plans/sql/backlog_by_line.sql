, o AS (SELECT DISTINCT machine_id, work_order_id FROM events
        WHERE source = 'cmms_work_order' AND status = 'open' AND priority = 'high' AND work_order_id IS NOT NULL)
SELECT g.target_node_id AS line_node, count(DISTINCT o.machine_id) AS machines, count(DISTINCT o.work_order_id) AS orders
FROM o JOIN graph g ON g.source_node_id = 'machine:' || o.machine_id
  AND g.relationship = 'BELONGS_TO' AND g.source_node_type = 'machine'
GROUP BY g.target_node_id
