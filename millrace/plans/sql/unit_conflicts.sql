SELECT machine_id, metric, list_sort(list(DISTINCT unit) FILTER (WHERE unit IS NOT NULL)) AS units, count(*) AS signals
FROM signals GROUP BY machine_id, metric
HAVING count(DISTINCT unit) >= 2
