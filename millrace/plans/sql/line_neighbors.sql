, ml AS (
  SELECT DISTINCT target_node_id AS line_node, source_node_id AS machine FROM graph
  WHERE relationship = 'BELONGS_TO' AND source_node_type = 'machine'
)
SELECT a.line_node, a.machine AS machine_a, b.machine AS machine_b
FROM ml a JOIN ml b ON a.line_node = b.line_node AND a.machine < b.machine
