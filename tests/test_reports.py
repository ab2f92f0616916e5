"""Report semantics on made-up rows: boundaries, ties and repeated reports."""

from __future__ import annotations

from millrace.functions import ts_literal
from millrace.operators import analytics, graph, validation
from tests.rows import landed_rows, signal

D = "2026-04-30"


def _order(event_id, status, ts, priority="high", wo="WO-1", machine="M-1"):
    return {"event_id": event_id, "source": "cmms_work_order", "machine_id": machine, "work_order_id": wo,
            "status": status, "priority": priority, "event_ts": ts, "ingestion_ts": ts}


def test_order_reported_open_twice_counts_once_and_appears_per_report(spark):
    events = validation.stored_events(landed_rows(spark, [
        _order("w1", "open", f"{D} 08:00:00"),
        _order("w2", "open", f"{D} 09:00:00"),
        _order("w3", "closed", f"{D} 10:00:00"),
        _order("w4", "Open", f"{D} 10:30:00", wo="WO-2"),
        _order("w5", "open", f"{D} 10:40:00", priority="HIGH", wo="WO-3"),
    ]))
    backlog = analytics.work_order_backlog(events, more_than=0).collect()
    assert [(r.machine_id, r.open_high_priority_count) for r in backlog] == [("M-1", 1)]
    ctx = graph.machine_context(graph.build_edges(events), events, "M-1").collect()
    assert sorted((r.item_type, r.node_id) for r in ctx) == [
        ("open_work_order", "workorder:WO-1"), ("open_work_order", "workorder:WO-1"),
        ("open_work_order", "workorder:WO-3"),
    ]


def test_recent_window_is_inclusive_and_open_ended(spark):
    as_of = f"{D} 12:00:00"
    events = validation.stored_events(landed_rows(spark, [
        signal("cut", "M-1", "2026-04-29 12:00:00", f"{D} 12:00:00", 10),
        signal("future", "M-1", "2026-05-02 00:00:00", f"{D} 12:00:00", 20),
        signal("old", "M-1", "2026-04-29 11:59:59", f"{D} 12:00:00", 1000),
        signal("tie-b", "M-3", f"{D} 11:00:00", f"{D} 11:01:00", 15),
        signal("tie-a", "M-2", f"{D} 11:00:00", f"{D} 11:01:00", 15),
        signal("quiet", "M-4", f"{D} 10:59:59", f"{D} 11:00:00", 1),
        signal("edge", "M-5", f"{D} 11:00:00", f"{D} 11:00:00", 1),
    ]))
    top = analytics.top_machines(events, ts_literal(as_of)).collect()
    assert [(r.rank, r.machine_id, r.avg_vibration, r.sample_count) for r in top[:3]] == [
        (1, "M-1", 15.0, 2), (2, "M-2", 15.0, 1), (3, "M-3", 15.0, 1)
    ]
    silent = {r.machine_id for r in analytics.silent_machines(events, ts_literal(as_of)).collect()}
    assert silent == {"M-4"}
