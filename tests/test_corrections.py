"""Corrections of stored tables leave what a run from scratch would have left."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from millrace import schemas as S
from millrace.plans import corrections, jobs
from millrace.plans.warehouse import Warehouse
from tests.rows import landed_rows, signal

FILES = [f"landing/dt=2026-07-0{d}/hr=05/gw-{g}.jsonl" for d in (1, 2) for g in "ab"]


def _rows():
    """Made-up readings: events sent by one gateway, by both, twice in a file, and misspelt ones."""
    def at(event_id, file, value, day=1, **kw):
        return signal(event_id, "mill", f"2026-07-0{day} 04:10:00", f"2026-07-0{day} 05:00:0{FILES.index(file)}", value, feed_file=file, sensor_id=f"s-{event_id}", **kw)

    rows = [
        at("only-a", FILES[0], 1), at("only-b", FILES[1], 2), at("a-then-b", FILES[0], 3), at("a-then-b", FILES[1], 4, day=2),
        at("b-then-a", FILES[1], 5), at("b-then-a", FILES[2], 6), at("same", FILES[0], 7), at("three", FILES[0], 8), at("three", FILES[1], 9), at("three", FILES[3], 10),
        at("comma", FILES[1], "1,5"), at("comma", FILES[2], 2.5), at("shout", FILES[2], 3) | {"source": " Machine-Signal"}, at("shout", FILES[0], 2),
        at("both", FILES[3], "2,5") | {"source": "MACHINE_SIGNAL"}, at("never", FILES[3], "x"), at(None, FILES[1], "3,5"),
    ]
    return [r | {"line_no": i} for i, r in enumerate(rows)]


def _warehouse(spark, path, rows):
    wh = Warehouse(spark, path)
    feed = landed_rows(spark, rows)
    jobs.ingest_files(wh, feed, files_per_batch=3)
    jobs.refresh_hourly(wh, wh.events.read(), None)
    jobs.refresh_graph(wh, wh.events.read())
    return wh


def _tables(wh):
    bag = lambda df: sorted(map(str, df.collect()))
    return [
        bag(wh.events.read_all().drop("created_at")), bag(wh.dead_letters()), bag(wh.committed_files().select("feed_file")),
        bag(wh.rollup.read().drop("created_at")), bag(wh.edges.read().drop("created_at")), bag(wh.sightings.read_all()), bag(wh.arrivals.read_all()),
    ]


def _empty(spark):
    return spark.createDataFrame([], S.ROLLUP), spark.createDataFrame([], S.EDGES)


def test_withdrawn_files_leave_no_trace(spark, tmp_dir):
    wh = _warehouse(spark, os.path.join(tmp_dir, "all"), _rows())
    report = corrections.withdraw_files(wh, F.col("feed_file").endswith("/gw-b.jsonl"), *_empty(spark))
    assert {(r.event_id, r.action, r.old_value, r.new_value) for r in report.collect()} == {
        ("only-b", "removed", 2.0, None), ("a-then-b", "restored", 4.0, 3.0), ("three", "restored", 10.0, 8.0)
    }
    others = [r for r in _rows() if not r["feed_file"].endswith("b.jsonl")]
    assert _tables(wh) == _tables(_warehouse(spark, os.path.join(tmp_dir, "others"), others))
    assert corrections.withdraw_files(wh, F.col("feed_file").endswith("/gw-b.jsonl"), *_empty(spark)).isEmpty()


def test_replayed_rows_take_the_place_that_they_had_in_the_feed(spark, tmp_dir):
    wh = _warehouse(spark, os.path.join(tmp_dir, "old"), _rows())
    respelt = {"source": F.replace(F.lower(F.trim("source")), F.lit("-"), F.lit("_")), "value": F.replace("value", F.lit(","), F.lit("."))}
    report = {r.rule: (r.dead_letters, r.recovered, r.stored_events) for r in corrections.replay_dead_letters(wh, respelt).collect()}
    # "comma" was sent again later, so its recovered row is not stored.
    assert report == {
        "missing_event_id": (1, 0, 0), "invalid_source": (2, 2, 2), "missing_machine_id": (0, 0, 0), "invalid_event_ts": (0, 0, 0),
        "invalid_ingestion_ts": (0, 0, 0), "missing_signal_metric_or_value": (3, 1, 0),
    }
    right = [r | {"source": "machine_signal", "value": r["value"].replace(",", ".")} for r in _rows()]
    events, dead, *_ = _tables(_warehouse(spark, os.path.join(tmp_dir, "new"), right))
    assert _tables(wh)[:2] == [events, dead]
    assert [r.recovered for r in corrections.replay_dead_letters(wh, respelt).collect()] == [0] * 6
    assert _tables(wh)[:2] == [events, dead]


def test_imported_history_equals_a_full_build(spark, tmp_dir):
    wh = _warehouse(spark, os.path.join(tmp_dir, "wh"), _rows()[:8])
    late = landed_rows(spark, [r | {"feed_file": "export"} for r in _rows()[8:]] + [{"event_id": "bad", "feed_file": "export"}])
    corrections.import_history(wh, late)
    tables = _tables(wh)
    jobs.refresh_hourly(wh, wh.events.read(), None)
    jobs.refresh_graph(wh, wh.events.read())
    assert _tables(wh)[3:] == tables[3:]
    corrections.import_history(wh, late)
    assert _tables(wh) == tables
