SELECT source_node_id AS sensor_node, count(DISTINCT target_node_id) AS machines,
       list_sort(list(DISTINCT target_node_id)) AS machine_nodes, min(valid_from) AS first_seen
FROM graph WHERE relationship = 'MONITORS' AND source_node_type = 'sensor'
GROUP BY source_node_id HAVING count(DISTINCT target_node_id) >= 2
