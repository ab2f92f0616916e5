SELECT CAST(row_number() OVER (ORDER BY avg_vibration DESC, machine_id) AS INTEGER) AS rank,
       machine_id, avg_vibration, sample_count
FROM (
  SELECT machine_id, avg(value) AS avg_vibration, count(*) AS sample_count
  FROM signals
  WHERE metric = 'vibration' AND event_ts >= TIMESTAMP '2026-03-16 00:00:00' - INTERVAL 24 HOUR
  GROUP BY machine_id
)
ORDER BY avg_vibration DESC, machine_id
LIMIT 5
