, p AS (SELECT machine_id, date_diff('microsecond', TIMESTAMP '2026-03-02 00:00:00', hour_start) / 86400e6 AS x,
               vibration_avg AS y FROM metric_hours WHERE vibration_avg IS NOT NULL)
SELECT machine_id, count(*) AS hours, regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM p GROUP BY machine_id HAVING count(*) >= 24
