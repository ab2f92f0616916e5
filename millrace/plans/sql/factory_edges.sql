SELECT * FROM rebuilt WHERE relationship = 'BELONGS_TO' AND source_node_type = 'line'
