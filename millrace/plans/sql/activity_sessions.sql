, o AS (SELECT machine_id, event_ts, metric,
               lag(event_ts) OVER (PARTITION BY machine_id ORDER BY event_ts) AS prev FROM signals),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY machine_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT machine_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS signals,
       count(DISTINCT metric) AS metrics
FROM s GROUP BY machine_id, sid
