SELECT machine_id, metric, date_trunc('hour', event_ts) AS hour_start,
       count(*) AS sample_count, avg(value) AS avg_value, min(value) AS min_value,
       max(value) AS max_value, max(event_ts) AS last_event_ts
FROM signals
GROUP BY ALL
