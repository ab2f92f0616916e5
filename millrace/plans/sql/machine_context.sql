SELECT 'line' AS item_type, target_node_id AS node_id FROM graph
WHERE source_node_id = 'machine:M-000-00017' AND relationship = 'BELONGS_TO' AND target_node_type = 'line'
UNION ALL
SELECT 'factory', f.target_node_id FROM graph l JOIN graph f ON l.target_node_id = f.source_node_id
WHERE l.source_node_id = 'machine:M-000-00017' AND l.relationship = 'BELONGS_TO' AND l.target_node_type = 'line'
  AND f.relationship = 'BELONGS_TO' AND f.target_node_type = 'factory'
UNION ALL
SELECT 'sensor', source_node_id FROM graph WHERE target_node_id = 'machine:M-000-00017' AND relationship = 'MONITORS'
UNION ALL
SELECT 'open_work_order', g.source_node_id FROM graph g JOIN events e ON 'workorder:' || e.work_order_id = g.source_node_id
WHERE g.target_node_id = 'machine:M-000-00017' AND g.relationship = 'AFFECTS'
  AND e.source = 'cmms_work_order' AND e.status = 'open'
