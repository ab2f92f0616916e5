, v AS (SELECT event_id, machine_id, event_ts, value FROM signals WHERE metric = 'vibration')
SELECT a.event_id, a.machine_id, a.event_ts, a.value, avg(b.value) AS trailing_avg, count(*) AS trailing_count
FROM v a JOIN v b ON a.machine_id = b.machine_id AND b.event_ts > a.event_ts - INTERVAL 24 HOUR AND b.event_ts <= a.event_ts
GROUP BY a.event_id, a.machine_id, a.event_ts, a.value
