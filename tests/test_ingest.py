"""File-by-file ingest: the one-pass plan equals loading files one after another."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from millrace import schemas as S
from millrace.operators import validation
from millrace.plans import jobs
from millrace.plans.warehouse import Warehouse
from millrace.sources import readers
from millrace.sources.store import ConcurrentWrite, PartitionedTable, Store
from tests.rows import landed_rows, signal


def _sequential_loads(tagged_rows):
    """Brute force: apply each landed file in ascending order to a dict of stored rows."""
    by_file = {}
    for r in tagged_rows:
        by_file.setdefault(r["feed_file"], []).append(r)
    stored = {}
    for f in sorted(by_file):
        best = {}
        for r in by_file[f]:
            if r["reason"] != "":
                continue
            cur = best.get(r["event_id"])
            if cur is None or (r["ingestion_ts"], -r["line_no"]) > (cur["ingestion_ts"], -cur["line_no"]):
                best[r["event_id"]] = r
        stored.update(best)
    return {k: tuple(v[c] for c in S.EVENT_KEYS) for k, v in stored.items()}


def test_one_pass_equals_sequential_loads_on_odd_rows(spark, odd_dir):
    feed = readers.read_landed_feed(spark, odd_dir)
    tagged = [r.asDict() for r in validation.tag_feed(feed).collect()]
    want = _sequential_loads(tagged)
    got = {r.event_id: tuple(r[c] for c in S.EVENT_KEYS) for r in validation.stored_events(feed).collect()}
    assert got == want


def _feed(spark):
    f1 = "landing/dt=2026-04-30/hr=08/gw-a.jsonl"
    f2 = "landing/dt=2026-04-30/hr=09/gw-a.jsonl"
    f3 = "landing/dt=2026-04-30/hr=10/gw-a.jsonl"
    return landed_rows(
        spark,
        [
            signal("e1", "M-1", "2026-04-30 08:05:00", "2026-04-30 08:06:00", 1, feed_file=f1, line_no=1),
            signal("e2", "M-1", "2026-04-30 08:10:00", "2026-04-30 08:11:00", 2, feed_file=f1, line_no=2),
            signal(None, "M-1", "2026-04-30 08:10:00", "2026-04-30 08:11:00", 2, feed_file=f1, line_no=3),
            # e1 is corrected in a later file and moves to the previous day.
            signal("e1", "M-1", "2026-04-29 23:55:00", "2026-04-30 09:01:00", 10, feed_file=f2, line_no=1),
            signal("e3", "M-2", "2026-04-30 09:15:00", "2026-04-30 09:16:00", 3, feed_file=f2, line_no=2),
            signal("e4", "M-2", "2026-04-30 10:15:00", "2026-04-30 10:16:00", 4, feed_file=f3, line_no=1),
            {"event_id": "bad", "source": "heartbeat", "machine_id": "M-2", "feed_file": f3, "line_no": 2,
             "event_ts": "2026-04-30 10:15:00", "ingestion_ts": "2026-04-30 10:16:00"},
        ],
    )


def _events(wh):
    return sorted((r.event_id, r.value, str(r.event_ts)) for r in wh.events.read().collect())


def test_batched_ingest_moves_corrected_events_between_dates(spark, tmp_dir):
    feed = _feed(spark)
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    jobs.ingest_files(wh, feed, files_per_batch=1)
    assert _events(wh) == [
        ("e1", 10.0, "2026-04-29 23:55:00"),
        ("e2", 2.0, "2026-04-30 08:10:00"),
        ("e3", 3.0, "2026-04-30 09:15:00"),
        ("e4", 4.0, "2026-04-30 10:15:00"),
    ]
    by_date = wh.events.read(with_partition=True).groupBy("event_date").agg(F.collect_set("event_id")).collect()
    placement = {str(d): sorted(ids) for d, ids in by_date}
    assert placement == {"2026-04-29": ["e1"], "2026-04-30": ["e2", "e3", "e4"]}
    assert sorted(r.reason for r in wh.dead_letters().collect()) == [
        "Invalid or missing source; ", "Missing event_id; "
    ]


def test_resumed_ingest_equals_uninterrupted_run(spark, tmp_dir):
    feed = _feed(spark)
    whole = Warehouse(spark, os.path.join(tmp_dir, "whole"))
    jobs.ingest_files(whole, feed, files_per_batch=1)

    parts = Warehouse(spark, os.path.join(tmp_dir, "parts"))
    jobs.ingest_files(parts, feed, files_per_batch=1, max_batches=1)
    jobs.ingest_files(parts, feed, files_per_batch=1)

    assert _events(parts) == _events(whole)
    def dl(wh):
        return sorted((r.event_id or "", r.reason) for r in wh.dead_letters().collect())

    assert dl(parts) == dl(whole)
    assert parts.committed_files().count() == 3
    # A rerun with nothing pending changes nothing.
    assert jobs.ingest_files(parts, feed, files_per_batch=1) == []


def test_upsert_requires_key_columns(spark, tmp_dir):
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    rows = spark.createDataFrame([], S.ROLLUP).drop("metric")
    try:
        wh.rollup.upsert(rows, S.ROLLUP_KEY, key_fixes_partition=True)
    except ValueError as e:
        assert "metric" in str(e)
    else:
        raise AssertionError("expected ValueError")


def test_summary_counts_add_up(spark):
    feed = _feed(spark)
    s = {r.feed_file: r for r in jobs.ingest_summary(validation.tag_feed(feed)).collect()}
    assert [(r.input_rows, r.valid_rows, r.dead_rows, r.duplicate_rows) for _, r in sorted(s.items())] == [
        (3, 2, 1, 0), (2, 2, 0, 0), (2, 1, 1, 0)
    ]


def test_resumed_batches_write_each_dead_letter_once(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.001")
    feed = readers.read_landed_feed(spark, root)
    per_batch = 300
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    jobs.ingest_files(wh, feed, files_per_batch=per_batch, max_batches=1)
    jobs.ingest_files(wh, feed, files_per_batch=per_batch)

    def bag(df):
        return sorted((r.event_id or "", r.machine_id or "", r.reason) for r in df.collect())

    assert bag(wh.dead_letters()) == bag(validation.dead_letters(validation.tag_feed(feed)))
    want = validation.stored_events(feed)
    got = wh.events.read().select(*S.EVENT_KEYS)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_upsert_restamps_only_replaced_rows(spark, tmp_dir):
    import time

    f1 = "landing/dt=2026-04-30/hr=08/gw-a.jsonl"
    f2 = "landing/dt=2026-04-30/hr=09/gw-a.jsonl"
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    jobs.ingest_files(wh, landed_rows(spark, [
        signal("e1", "M-1", "2026-04-30 08:05:00", "2026-04-30 08:06:00", 1, feed_file=f1),
        signal("e2", "M-1", "2026-04-30 08:10:00", "2026-04-30 08:11:00", 2, feed_file=f1),
    ]))
    before = {r.event_id: r.created_at for r in wh.events.read().collect()}
    time.sleep(1.1)
    jobs.ingest_files(wh, landed_rows(spark, [
        signal("e1", "M-1", "2026-04-30 08:05:00", "2026-04-30 09:06:00", 5, feed_file=f2),
    ]))
    after = {r.event_id: (r.created_at, r.value) for r in wh.events.read().collect()}
    assert after["e2"] == (before["e2"], 2.0)
    assert after["e1"][1] == 5.0 and after["e1"][0] > before["e1"]


def test_later_run_keeps_the_dead_letters_of_earlier_ones(spark, tmp_dir):
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    first = [{"event_id": "x", "feed_file": "a"}]
    jobs.ingest_files(wh, landed_rows(spark, first))
    jobs.ingest_files(wh, landed_rows(spark, [*first, {"event_id": "y", "feed_file": "b"}]))
    assert sorted(r.event_id for r in wh.dead_letters().collect()) == ["x", "y"]


class Stopped(BaseException):
    """Stands for a process that ends in the middle of a load."""


@pytest.mark.parametrize("writes", range(5))
def test_load_stopped_at_any_write_shows_nothing(spark, tmp_dir, monkeypatch, writes):
    """Dead letters, loaded files, superseded rows and events are written one after another, then shown."""
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    jobs.ingest_files(wh, _feed(spark), files_per_batch=1, max_batches=1)
    def tables():
        return [sorted(map(str, df.collect())) for df in (wh.events.read_all(), wh.dead_letters(), wh.superseded.read(), wh.committed_files())]

    before, done = tables(), []
    real_write, real_show = PartitionedTable._write, Store._publish

    def write(table, rows):
        if len(done) == writes:
            raise Stopped
        done.append(table.name)
        return real_write(table, rows)

    def show(store, *args):
        raise Stopped

    with monkeypatch.context() as m, pytest.raises(Stopped):
        m.setattr(PartitionedTable, "_write", write)
        m.setattr(Store, "_publish", show)
        jobs.ingest_files(wh, _feed(spark))
    assert len(done) == writes and tables() == before
    jobs.ingest_files(wh, _feed(spark))
    assert len(wh.events.read().collect()) == 4 and wh.committed_files().count() == 3


def test_second_of_two_writers_is_refused(spark, tmp_dir):
    one, other = (Warehouse(spark, os.path.join(tmp_dir, "wh")) for _ in range(2))
    with pytest.raises(ConcurrentWrite), one.one_step():
        jobs.ingest_files(other, _feed(spark), files_per_batch=1, max_batches=1)
        jobs.ingest_batch(one, _feed(spark))
    assert [r.event_id for r in one.events.read().orderBy("event_id").collect()] == ["e1", "e2"]


def test_dead_letters_of_exported_lines_can_be_read(spark, tmp_dir):
    good = '{"event_id":"1","source":"machine_signal","machine_id":"M","event_ts":"2026-05-04T10:00:00Z","ingestion_ts":"2026-05-04T10:00:09Z","metric":"rpm","value":%s}'
    bodies = [good % "7.5", good % "7.5" + "x", good % '"1d"', "[]"]
    lines = spark.createDataFrame([("f", i, b) for i, b in enumerate(bodies)], S.FEED_LINES)
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    jobs.ingest_single_load(wh, readers.scan_jsonl_lines(lines).drop("corrupt_record"))
    assert [r.value for r in wh.events.read().collect()] == [7.5]
    reasons = sorted(r.reason for r in wh.dead_letters().collect())
    assert len(reasons) == 3 and reasons[2] == "Missing metric or value for machine_signal; "
