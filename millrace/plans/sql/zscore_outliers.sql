, st AS (SELECT machine_id, metric, count(*) AS n, avg(value) AS mu, stddev_pop(value) AS sd FROM signals GROUP BY ALL)
SELECT s.event_id, s.machine_id, s.metric, s.event_ts, s.value, (s.value - st.mu) / st.sd AS z
FROM signals s JOIN st USING (machine_id, metric)
WHERE st.n >= 10 AND st.sd > 0 AND abs(s.value - st.mu) > 3 * st.sd
