, l AS (SELECT machine_id, ingestion_ts, date_diff('microsecond', event_ts, ingestion_ts) / 1e6 AS lag FROM events)
SELECT machine_id, count(*) FILTER (WHERE lag < 0) AS negative_lag,
       count(*) FILTER (WHERE lag > 30 * 86400) AS far_future,
       min(lag) FILTER (WHERE lag < 0) AS worst_negative_s,
       max(ingestion_ts) AS latest_ingestion_ts
FROM l GROUP BY machine_id
HAVING count(*) FILTER (WHERE lag < 0 OR lag > 30 * 86400) > 0
