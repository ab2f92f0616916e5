SELECT * FROM (
  SELECT day, machine_id, signals, CAST(dense_rank() OVER (PARTITION BY day ORDER BY signals DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(event_ts AS DATE) AS day, machine_id, count(*) AS signals FROM signals GROUP BY ALL)
) WHERE rank <= 3
