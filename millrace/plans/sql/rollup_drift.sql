SELECT h.machine_id, h.metric, h.hour_start, h.sample_count AS stored_count, f.sample_count AS fresh_count,
       CASE WHEN f.sample_count IS NULL THEN 'no_events'
            WHEN h.sample_count = f.sample_count AND h.min_value IS NOT DISTINCT FROM f.min_value
             AND h.max_value IS NOT DISTINCT FROM f.max_value AND h.last_event_ts IS NOT DISTINCT FROM f.last_event_ts
             AND ((h.avg_value IS NULL AND f.avg_value IS NULL)
                  OR abs(h.avg_value - f.avg_value) <= 1e-9 * greatest(abs(h.avg_value), abs(f.avg_value)))
            THEN 'match' ELSE 'differs' END AS status
FROM signal_hourly h LEFT JOIN hourly f USING (machine_id, metric, hour_start)
