"""Retention drops whole expired date partitions and nothing else."""

from __future__ import annotations

import datetime as dt
import os

from millrace.plans import jobs
from millrace.plans.retention import purge_events
from millrace.plans.warehouse import Warehouse
from tests.rows import landed_rows, signal


def test_purge_drops_expired_dates_only(spark, tmp_dir):
    rows = [
        signal("a", "M-1", "2026-04-20 08:05:00", "2026-04-20 08:06:00", 1),
        signal("b", "M-1", "2026-04-23 00:00:00", "2026-04-23 00:01:00", 2),
        signal("c", "M-1", "2026-04-29 08:05:00", "2026-04-29 08:06:00", 3),
    ]
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    feed = landed_rows(spark, rows)
    jobs.ingest_files(wh, feed)
    jobs.refresh_hourly(wh, wh.events.read(), None)
    before = wh.rollup.read().count()
    cleared = purge_events(wh, dt.datetime(2026, 4, 23))
    assert cleared == [dt.date(2026, 4, 20)]
    assert sorted(r.event_id for r in wh.events.read().collect()) == ["b", "c"]
    assert wh.rollup.read().count() == before


def test_purge_inside_a_day_keeps_later_rows(spark, tmp_dir):
    rows = [
        signal("a", "M-1", "2026-04-23 08:05:00", "2026-04-23 08:06:00", 1),
        signal("b", "M-1", "2026-04-23 13:00:00", "2026-04-23 13:01:00", 2),
    ]
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    jobs.ingest_files(wh, landed_rows(spark, rows))
    purge_events(wh, dt.datetime(2026, 4, 23, 12))
    assert [r.event_id for r in wh.events.read().collect()] == ["b"]
