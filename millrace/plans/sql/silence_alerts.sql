-- Every check looks at the whole event table as it stood at its hour.
, per_file AS (
  SELECT *, strptime(regexp_extract(feed_file, 'dt=([0-9-]+)/hr=([0-9]+)', 1) || regexp_extract(feed_file, 'dt=([0-9-]+)/hr=([0-9]+)', 2), '%Y-%m-%d%H')
         + INTERVAL 1 HOUR AS landed
  FROM valid QUALIFY row_number() OVER (PARTITION BY event_id, feed_file ORDER BY ingestion_ts DESC, line_no) = 1
),
spans AS (
  SELECT min(h) + INTERVAL 1 HOUR AS first_check, max(h) + INTERVAL 1 HOUR AS last_check
  FROM (SELECT strptime(regexp_extract(feed_file, 'dt=([0-9-]+)/', 1) || regexp_extract(feed_file, 'hr=([0-9]+)/', 1), '%Y-%m-%d%H') AS h FROM plant_events)
),
checks AS (SELECT unnest(generate_series(first_check, last_check, INTERVAL 1 HOUR)) AS c FROM spans),
stood AS (
  SELECT c, event_id, arg_max(struct_pack(source, machine_id, event_ts), feed_file) AS e
  FROM checks JOIN per_file ON landed <= c GROUP BY c, event_id
),
silent AS (
  SELECT e.machine_id AS machine_id, c, max(e.event_ts) AS latest FROM stood WHERE e.source = 'machine_signal'
  GROUP BY ALL HAVING max(e.event_ts) < c - INTERVAL 1 HOUR
),
runs AS (SELECT *, c - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY machine_id ORDER BY c) AS run FROM silent)
SELECT machine_id, min(c) AS raised_at, arg_min(latest, c) AS last_signal_ts,
       CASE WHEN max(c) < (SELECT last_check FROM spans) THEN max(c) + INTERVAL 1 HOUR END AS cleared_at,
       EXISTS (SELECT 1 FROM signals s WHERE s.machine_id = runs.machine_id AND s.event_ts >= min(runs.c) - INTERVAL 1 HOUR AND s.event_ts < min(runs.c)) AS false_alarm
FROM runs GROUP BY machine_id, run
