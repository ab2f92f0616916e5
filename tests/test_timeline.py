"""The timeline of one machine, from stored tables with bound parameters."""

from __future__ import annotations

from millrace import schemas as S
from millrace.plans import queries as q
from tests.rows import landed_rows, signal


def test_timeline_has_the_machines_rows_in_range(spark, tmp_dir):
    def at(ts):
        return {"event_ts": ts, "ingestion_ts": ts}

    order = {"source": "cmms_work_order", "machine_id": "M-7", "work_order_id": "WO-1", "priority": "low"}
    rows = [
        signal("s1", "M-7", "2026-05-04T10:05:00Z", "2026-05-04T10:06:00Z", 2.0),
        signal("s2", "M-7", "2026-05-05T00:00:00Z", "2026-05-05T00:01:00Z", 9.0),
        signal("s3", "m-7", "2026-05-04T10:05:00Z", "2026-05-04T10:06:00Z", 5.0),
        order | at("2026-05-04T11:00:00Z") | {"event_id": "w1", "status": "open"},
        order | at("2026-05-04T12:00:00Z") | {"event_id": "w2", "status": None, "work_order_id": None},
    ]
    landed_rows(spark, rows).write.parquet(f"{tmp_dir}/plant_events.parquet")
    spark.createDataFrame([], S.ROLLUP).write.parquet(f"{tmp_dir}/signal_hourly.parquet")
    spark.createDataFrame([], S.EDGES).write.parquet(f"{tmp_dir}/plant_edges.parquet")

    day = {"since": "2026-05-04 00:00:00", "until": "2026-05-05 00:00:00"}
    got = {(str(r["ts"])[11:16], *r[1:]) for r in q.machine_timeline(spark, tmp_dir, "M-7", **day).collect()}
    assert got == {
        ("10:00", "hour", "vibration", None, 2.0),
        ("10:05", "edge", "sensor:S-1", "MONITORS", None),
        ("11:00", "work_order", "WO-1", "open", None),
        ("11:00", "edge", "workorder:WO-1", "AFFECTS", None),
        ("12:00", "work_order", None, None, None),
    }
    assert q.machine_timeline(spark, tmp_dir, "' OR '1' = '1", **day).isEmpty()
