"""Broken constraints are counted, and stop a load before it changes a table."""

from __future__ import annotations

import pytest

from millrace import schemas as S
from millrace.operators.quality import ConstraintViolation
from millrace.operators import validation
from millrace.plans import queries as q
from millrace.plans.warehouse import Warehouse
from millrace.sources.store import conform
from tests.rows import landed_rows, signal

HOUR = "2026-05-04T10:00:00Z"


def _typed(spark, rows):
    return validation.tag_feed(landed_rows(spark, rows))


def test_unvalidated_feed_breaks_what_the_stored_table_keeps(spark, tmp_dir):
    rows = [
        signal("a", "M-1", HOUR, HOUR, 1.0),
        signal("a", "M-1", HOUR, HOUR, 2.0),
        signal("b", "", HOUR, "soon", 1.0),
        signal(None, "M-2", HOUR, HOUR, 1.0) | {"source": "heartbeat"},
    ]
    landed_rows(spark, rows).write.parquet(f"{tmp_dir}/plant_events.parquet")
    report = {(r["state"], r["constraint_name"]): r["violations"] for r in q.event_constraint_report(spark, tmp_dir).collect()}
    broken = {name: n for (state, name), n in report.items() if state == "unvalidated" and n}
    assert broken == {"primary_key": 3, "not_null:event_id": 1, "not_null:machine_id": 1, "not_null:ingestion_ts": 1, "check:source": 1}
    assert [n for (state, _), n in report.items() if state == "stored"] == [0] * 7


@pytest.mark.parametrize("fault", [{"source": "heartbeat"}, {"machine_id": None}, {"event_id": "good"}])
def test_load_that_breaks_a_constraint_is_refused(spark, tmp_dir, fault):
    feed = _typed(spark, [signal("good", "M-1", HOUR, HOUR, 1.0), signal("bad", "M-1", HOUR, HOUR, 1.0) | fault])
    wh = Warehouse(spark, tmp_dir)
    with pytest.raises(ConstraintViolation):
        wh.events.upsert(conform(feed.select(*S.EVENT_KEYS), S.EVENTS_STORED), ["event_id"], key_fixes_partition=False)
    assert wh.events.read().count() == 0
