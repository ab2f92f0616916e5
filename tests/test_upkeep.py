"""Packing files changes no row, and the history gives back every state of the event table."""

from __future__ import annotations

import os

import pytest

from millrace import schemas as S
from millrace.plans import history, jobs, upkeep
from millrace.plans.warehouse import Warehouse
from millrace.sources.store import PartitionedTable
from tests.rows import landed_rows, signal

FILES = [f"landing/dt=2026-07-01/hr=0{h}/gw-a.jsonl" for h in range(4)]


def _feed(spark, files):
    """Made-up readings: one changes and goes back, one is sent again unchanged, one is new in each file."""
    rows = []
    for i, file in enumerate(FILES):
        sent = [("changes", [1, 2, 2, 1][i], 10), ("same", 5, 11), (f"new-{i}", i, 12)]
        rows += [signal(e, "mill", f"2026-07-01 0{i if e[0] == 'n' else 0}:10:00", f"2026-07-01 {hour}:00:00", v, feed_file=file) for e, v, hour in sent]
        rows.append({"event_id": f"bad-{i}", "feed_file": file})
    return landed_rows(spark, [r for r in rows if r["feed_file"] in files])


def _bag(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """A warehouse that loaded one file at a time, and the event table after each."""
    wh, states = Warehouse(spark, str(tmp_path_factory.mktemp("upkeep"))), []
    for i in range(len(FILES)):
        jobs.ingest_files(wh, _feed(spark, FILES[: i + 1]))
        states.append(_bag(wh.events.read().select(*S.EVENT_KEYS)))
    return wh, states


def test_history_gives_the_event_table_after_each_load(loaded):
    wh, states = loaded
    assert [_bag(history.events_after(wh, file)) for file in FILES] == states
    assert history.events_after(wh, "never landed").isEmpty()
    rows = {(r.event_id, r.version): (r.known_from, r.known_until, r.value) for r in history.event_history(wh).collect()}
    assert [rows["changes", i] for i in (1, 2, 3)] == [(FILES[0], FILES[1], 1.0), (FILES[1], FILES[3], 2.0), (FILES[3], None, 1.0)]
    assert rows["same", 1] == (FILES[0], None, 5.0) and len(rows) == 3 + 1 + 4


def test_packing_stops_midway_without_loss_and_then_ends(loaded, monkeypatch):
    wh, _ = loaded
    rows = lambda: [_bag(t.read_all()) for t in wh.tables()]
    before, files = rows(), [t.file_count() for t in wh.tables()]
    with monkeypatch.context() as m:
        def stop(*_):
            raise OSError("made up for the test")
        m.setattr(wh.store, "change", stop)
        with pytest.raises(OSError):
            upkeep.compact_tables(wh)
    assert rows() == before and [t.file_count() for t in wh.tables()] == files

    report = {r.table_name: r for r in upkeep.compact_tables(wh).collect()}
    assert rows() == before
    dead = report["dead_letter_events"]
    assert (dead.rows, dead.files_before, dead.files_after) == (4, 4, 1)
    assert report["context_edges"].rows == report["context_edges"].files_after == 0
    assert all(t.file_count() == len(wh.store.folders(t.name)) for t in wh.tables())
    monkeypatch.setattr(PartitionedTable, "_pack", lambda *_: pytest.fail("packed twice"))
    upkeep.compact_tables(wh)


def test_packed_files_reach_the_target(spark, loaded, tmp_dir):
    """Of many files only those below the target are written again, and several may remain."""
    wh = Warehouse(spark, os.path.join(tmp_dir, "large"))
    rows = spark.range(60_000).selectExpr("uuid() AS batch_id", "'landing/dt=2026-07-01/x' AS feed_file", "localtimestamp() AS committed_at")
    for part in rows.randomSplit([1.0] * 5, seed=1):
        wh.files.append(part)
    before, target = wh.files.read_all().count(), 700_000
    wh.files.compact(target)
    sizes = sorted(n for loads in wh.files._sizes().values() for files in loads.values() for n in files)
    assert len(sizes) > 1 and sizes[0] + sizes[1] >= target and wh.files.read_all().count() == before
