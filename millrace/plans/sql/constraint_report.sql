, h AS (
  SELECT 'signal_hourly' AS table_name, 'primary_key' AS constraint_name,
         (SELECT count(*) FROM signal_hourly WHERE machine_id IS NULL OR metric IS NULL OR hour_start IS NULL)
         + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM signal_hourly
                     WHERE machine_id IS NOT NULL AND metric IS NOT NULL AND hour_start IS NOT NULL
                     GROUP BY machine_id, metric, hour_start HAVING count(*) > 1)), 0) AS violations
  UNION ALL SELECT 'signal_hourly', 'not_null:machine_id', count(*) FILTER (WHERE machine_id IS NULL) FROM signal_hourly
  UNION ALL SELECT 'signal_hourly', 'not_null:metric', count(*) FILTER (WHERE metric IS NULL) FROM signal_hourly
  UNION ALL SELECT 'signal_hourly', 'not_null:hour_start', count(*) FILTER (WHERE hour_start IS NULL) FROM signal_hourly
  UNION ALL SELECT 'signal_hourly', 'not_null:sample_count', count(*) FILTER (WHERE sample_count IS NULL) FROM signal_hourly
  UNION ALL
  SELECT 'plant_edges', 'primary_key',
         (SELECT count(*) FROM plant_edges WHERE edge_id IS NULL)
         + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM plant_edges WHERE edge_id IS NOT NULL
                     GROUP BY edge_id HAVING count(*) > 1)), 0)
  UNION ALL SELECT 'plant_edges', 'not_null:edge_id', count(*) FILTER (WHERE edge_id IS NULL) FROM plant_edges
  UNION ALL SELECT 'plant_edges', 'not_null:source_node_id', count(*) FILTER (WHERE source_node_id IS NULL) FROM plant_edges
  UNION ALL SELECT 'plant_edges', 'not_null:source_node_type', count(*) FILTER (WHERE source_node_type IS NULL) FROM plant_edges
  UNION ALL SELECT 'plant_edges', 'not_null:relationship', count(*) FILTER (WHERE relationship IS NULL) FROM plant_edges
  UNION ALL SELECT 'plant_edges', 'not_null:target_node_id', count(*) FILTER (WHERE target_node_id IS NULL) FROM plant_edges
  UNION ALL SELECT 'plant_edges', 'not_null:target_node_type', count(*) FILTER (WHERE target_node_type IS NULL) FROM plant_edges
  UNION ALL SELECT 'plant_edges', 'not_null:valid_from', count(*) FILTER (WHERE valid_from IS NULL) FROM plant_edges
)
SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS ok FROM h
