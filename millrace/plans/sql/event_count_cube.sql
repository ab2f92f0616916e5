SELECT CAST(grouping(source) + grouping(day) AS INTEGER) AS level, source, day, count(*) AS events,
       count(DISTINCT machine_id) AS machines
FROM (SELECT source, CAST(event_ts AS DATE) AS day, machine_id FROM events)
GROUP BY ROLLUP (source, day)
