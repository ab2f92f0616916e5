SELECT factory_id, metric, date_trunc('hour', event_ts) AS hour_start, count(DISTINCT machine_id) AS machines,
       count(*) AS samples, avg(value) AS avg_value, max(value) AS max_value
FROM placed WHERE factory_id IS NOT NULL GROUP BY ALL
