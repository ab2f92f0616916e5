SELECT source_node_id AS machine_node, target_node_id AS line_node, valid_from,
       lead(valid_from) OVER (PARTITION BY source_node_id ORDER BY valid_from, target_node_id) AS valid_to
FROM graph WHERE relationship = 'BELONGS_TO' AND source_node_type = 'machine'
