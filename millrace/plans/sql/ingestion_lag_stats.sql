, l AS (SELECT machine_id, CAST(event_ts AS DATE) AS day, date_diff('microsecond', event_ts, ingestion_ts) / 1e6 AS lag FROM events)
SELECT machine_id, day, count(*) AS events, avg(lag) AS avg_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 7200) AS late_events, count(*) FILTER (WHERE lag < 0) AS skewed_events
FROM l GROUP BY machine_id, day
