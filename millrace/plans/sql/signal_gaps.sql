, o AS (SELECT machine_id, metric, hour_start, lag(hour_start) OVER (PARTITION BY machine_id, metric ORDER BY hour_start) AS prev
        FROM hourly)
SELECT machine_id, metric, prev + INTERVAL 1 HOUR AS gap_start,
       CAST(date_diff('hour', prev, hour_start) - 1 AS BIGINT) AS missing_hours
FROM o WHERE hour_start > prev + INTERVAL 1 HOUR
