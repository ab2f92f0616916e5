, w AS (SELECT machine_id, value, time_bucket(INTERVAL 15 MINUTE, event_ts) - k * INTERVAL 15 MINUTE AS window_start
        FROM signals, unnest([0, 1, 2, 3]) AS t(k) WHERE metric = 'vibration')
SELECT machine_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS samples,
       avg(value) AS avg_vibration, max(value) AS max_vibration
FROM w GROUP BY machine_id, window_start
