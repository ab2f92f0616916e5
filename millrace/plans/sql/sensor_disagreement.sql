, s AS (SELECT machine_id, metric, date_trunc('hour', event_ts) AS h, sensor_id, value FROM signals WHERE sensor_id IS NOT NULL),
own AS (SELECT machine_id, metric, h, sensor_id, avg(value) AS level FROM s GROUP BY ALL),
pairs AS (SELECT own.*, (SELECT avg(p.value) FROM s p WHERE p.machine_id = own.machine_id AND p.metric = own.metric
                         AND p.h = own.h AND p.sensor_id <> own.sensor_id) AS peers FROM own)
SELECT sensor_id, machine_id, metric, count(*) AS shared_hours, avg(level) AS sensor_avg, avg(peers) AS peers_avg,
       avg(level) / nullif(avg(peers), 0) AS ratio
FROM pairs WHERE peers IS NOT NULL GROUP BY ALL
