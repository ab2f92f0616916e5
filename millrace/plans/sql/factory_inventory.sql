, fl AS (SELECT DISTINCT target_node_id AS f, source_node_id AS l FROM graph
         WHERE relationship = 'BELONGS_TO' AND target_node_type = 'factory'),
lm AS (SELECT DISTINCT target_node_id AS l, source_node_id AS m FROM graph
       WHERE relationship = 'BELONGS_TO' AND source_node_type = 'machine'),
ms AS (SELECT DISTINCT target_node_id AS m, source_node_id AS s FROM graph WHERE relationship = 'MONITORS')
SELECT fl.f AS factory_node, count(DISTINCT fl.l) AS lines, count(DISTINCT lm.m) AS machines, count(DISTINCT ms.s) AS sensors
FROM fl LEFT JOIN lm ON fl.l = lm.l LEFT JOIN ms ON lm.m = ms.m
GROUP BY fl.f
