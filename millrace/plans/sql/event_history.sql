-- A file's row of an event begins a version unless it equals the row that was stored before.
, per_file AS (
  SELECT * EXCLUDE (line_no) FROM valid
  QUALIFY row_number() OVER (PARTITION BY event_id, feed_file ORDER BY ingestion_ts DESC, line_no) = 1
),
begun AS (
  SELECT * FROM (SELECT per_file AS r, lag(per_file) OVER (PARTITION BY event_id ORDER BY feed_file) AS p FROM per_file)
  WHERE p IS NULL OR struct_pack(a := r.source, b := r.machine_id, c := r.sensor_id, d := r.event_ts, e := r.ingestion_ts, f := r.metric, g := r.value,
      h := r.unit, i := r.factory_id, j := r.line_id, k := r.work_order_id, l := r.status, m := r.machine_type, n := r.priority)
    IS DISTINCT FROM struct_pack(a := p.source, b := p.machine_id, c := p.sensor_id, d := p.event_ts, e := p.ingestion_ts, f := p.metric, g := p.value,
      h := p.unit, i := p.factory_id, j := p.line_id, k := p.work_order_id, l := p.status, m := p.machine_type, n := p.priority)
)
SELECT r.event_id, row_number() OVER later AS version, r.feed_file AS known_from, lead(r.feed_file) OVER later AS known_until,
       r.source, r.machine_id, r.sensor_id, r.event_ts, r.ingestion_ts, r.metric, r.value, r.unit, r.factory_id, r.line_id,
       r.work_order_id, r.status, r.machine_type, r.priority
FROM begun WINDOW later AS (PARTITION BY r.event_id ORDER BY r.feed_file)
