"""Hourly rollup, its incremental refresh and the look-back boundary."""

from __future__ import annotations

import datetime as dt
import os

from millrace import schemas as S
from millrace.operators import rollup, validation
from millrace.plans import jobs
from millrace.plans.warehouse import Warehouse
from tests.rows import landed_rows, signal

D = "2026-04-30"


def _events(spark, rows):
    return validation.stored_events(landed_rows(spark, rows))


def _bucket(wh, hour):
    rows = [r for r in wh.rollup.read().collect() if r.hour_start == dt.datetime.fromisoformat(f"{D} {hour}")]
    assert len(rows) == 1
    return rows[0]


def test_bucket_holds_its_hour_and_nothing_else(spark, tmp_dir):
    """Readings on the hour's first and last moment are in; the next moment is not."""
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    moments = {"13:59:59.999999": 900, "14:00:00": -4, "14:30:00": 1, "14:59:59.999999": 6, "15:00:00": 900}
    rows = [signal(t, "lathe", f"{D} {t}", f"{D} 15:30:00", v, metric="rpm", sensor_id=t) for t, v in moments.items()]
    assert jobs.refresh_hourly(wh, _events(spark, rows)) == 3
    r = _bucket(wh, "14:00:00")
    assert (r.sample_count, r.avg_value, r.min_value, r.max_value) == (3, 1.0, -4.0, 6.0)
    assert r.last_event_ts == dt.datetime.fromisoformat(f"{D} 14:59:59.999999")


def test_late_reading_brings_back_all_of_its_bucket(spark, tmp_dir):
    """The other readings of the bucket arrived ten hours before the one that dirties it."""
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    old = [signal(f"o{i}", "lathe", f"{D} 03:0{i}:00", f"{D} 03:10:00", i) for i in range(5)]
    late = signal("late", "lathe", f"{D} 03:59:00", f"{D} 13:10:00", 20)
    assert jobs.refresh_hourly(wh, _events(spark, [*old, late])) == 1
    r = _bucket(wh, "03:00:00")
    assert (r.sample_count, r.avg_value) == (6, 5.0)


def test_lookback_boundary_is_inclusive(spark):
    mark = f"{D} 12:00:00"
    rows = [
        signal("m", "M-1", f"{D} 11:00:00", mark, 1),
        signal("edge", "M-2", f"{D} 09:00:00", f"{D} 10:00:00", 1),
        signal("out", "M-3", f"{D} 08:00:00", f"{D} 09:59:59.999999", 1),
    ]
    sig = rollup.signals(_events(spark, rows))
    dirty = {r.machine_id for r in rollup.dirty_buckets(sig).collect()}
    assert dirty == {"M-1", "M-2"}
    assert {r.machine_id for r in rollup.dirty_buckets(sig, None).collect()} == {"M-1", "M-2", "M-3"}


def test_old_event_arriving_now_is_folded_in(spark):
    rows = [
        signal("now", "M-1", f"{D} 11:00:00", f"{D} 12:00:00", 1),
        signal("old", "M-2", "2026-04-27 08:00:00", f"{D} 11:59:00", 1),
    ]
    dirty = {(r.machine_id, r.hour_start.day) for r in rollup.dirty_buckets(rollup.signals(_events(spark, rows))).collect()}
    assert ("M-2", 27) in dirty


def test_refresh_with_nothing_writes_nothing(spark, tmp_dir):
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    empty = spark.createDataFrame([], S.EVENTS)
    assert jobs.refresh_hourly(wh, empty) == 0
    assert jobs.refresh_graph(wh, empty) == 0
    assert not wh.rollup.exists() and not wh.edges.exists()


def test_daily_rollup_combines_exactly(spark):
    hourly = spark.createDataFrame(
        [
            ("M-1", "vibration", dt.datetime(2026, 4, 30, 8), 2, 81.0, 80.0, 82.0, dt.datetime(2026, 4, 30, 8, 25), None),
            ("M-1", "vibration", dt.datetime(2026, 4, 30, 9), 1, 90.0, 90.0, 90.0, dt.datetime(2026, 4, 30, 9, 10), None),
        ],
        S.ROLLUP,
    )
    r = rollup.daily_rollup(hourly).first()
    assert (r.sample_count, r.avg_value, r.min_value, r.max_value, r.hours) == (3, 84.0, 80.0, 90.0, 2)


def test_refresh_reads_only_dirty_dates(spark, tmp_dir):
    rows = [
        signal("a", "M-1", "2026-04-20 08:05:00", "2026-04-20 08:06:00", 1),
        signal("b", "M-1", f"{D} 08:05:00", f"{D} 08:06:00", 2),
        signal("c", "M-1", f"{D} 08:10:00", f"{D} 09:00:00", 4),
    ]
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    jobs.ingest_files(wh, landed_rows(spark, rows))
    pruned = Warehouse(spark, os.path.join(tmp_dir, "pruned"))
    plain = Warehouse(spark, os.path.join(tmp_dir, "plain"))
    jobs.refresh_hourly(pruned, wh.events.read(with_partition=True))
    jobs.refresh_hourly(plain, wh.events.read())
    cols = [c for c in S.ROLLUP_COLUMNS if c != "created_at"]
    got = sorted(tuple(r[c] for c in cols) for r in pruned.rollup.read().collect())
    assert got == sorted(tuple(r[c] for c in cols) for r in plain.rollup.read().collect())
    assert [(r[0], r[1]) for r in [(g[3], g[4]) for g in got]] == [(2, 3.0)]
    sig = rollup.signals(wh.events.read(with_partition=True))
    plan = rollup.refreshed_buckets(sig, rollup.DEFAULT_LOOKBACK, "event_date")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date#" in plan
