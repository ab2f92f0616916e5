SELECT source_node_id AS machine_node, count(*) AS line_count,
       list(target_node_id ORDER BY valid_from, target_node_id) AS lines
FROM graph WHERE relationship = 'BELONGS_TO' AND source_node_type = 'machine'
GROUP BY source_node_id HAVING count(*) > 1
