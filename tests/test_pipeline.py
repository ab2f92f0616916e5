"""The end-to-end pipeline, its command line, SQL over the warehouse and plan shapes."""

from __future__ import annotations

import json
import os

from millrace import __main__ as cli
from millrace.plans import jobs
from millrace.plans import queries as q
from millrace.plans.warehouse import Warehouse
from millrace.sources.sql import table_query
from tests.rows import landed_rows, signal

D = "2026-04-30"


def _feed(spark):
    """A made-up hour of a packing line: two weights, one of them sent three times, and one lost."""
    weight = lambda i, minute, value: signal(i, "packer", f"{D}T21:{minute}:00Z", f"{D}T21:59:00Z", value, metric="pressure", sensor_id="scale")
    return landed_rows(spark, [
        weight("w-a", "10", 3), weight("w-a", "10", 3), weight("w-a", "10", 3), weight("w-b", "40", 6), weight("w-c", "45", None),
        {"event_id": "site", "source": "machine_metadata", "machine_id": "packer", "line_id": "east",
         "event_ts": f"{D}T21:00:00Z", "ingestion_ts": f"{D}T21:00:00Z"},
    ])


def test_pipeline_then_sql_over_the_warehouse(spark, tmp_dir):
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    summary = jobs.run_pipeline(wh, _feed(spark))[0].summary.first()
    assert (summary.input_rows, summary.valid_rows, summary.dead_rows, summary.duplicate_rows) == (6, 3, 1, 2)
    ask = lambda sql, **values: [tuple(r) for r in table_query(spark, wh, sql, values).collect()]
    assert ask("SELECT sample_count, avg_value FROM machine_signal_hourly WHERE machine_id = :m", m="packer") == [(2, 4.5)]
    assert ask("SELECT sample_count FROM machine_signal_hourly WHERE machine_id = :m", m="other") == []
    assert sorted(ask("SELECT relationship, target_node_id FROM context_edges")) == [("BELONGS_TO", "line:east"), ("MONITORS", "machine:packer")]
    assert ask("SELECT event_id FROM dead_letter_events") == [("w-c",)]


def test_command_line_reads_jsonl(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    # Made-up landed lines, one of them cut off mid-object.
    lines = [
        json.dumps({"event_id": "a", "source": "machine_signal", "machine_id": "M-1", "sensor_id": "S-1",
                    "event_ts": f"{D}T08:05:00Z", "ingestion_ts": f"{D}T08:06:00Z", "metric": "vibration", "value": 4.5}),
        json.dumps({"event_id": "b", "source": "machine_signal", "machine_id": "M-1", "sensor_id": "S-1",
                    "event_ts": f"{D}T08:15:00Z", "ingestion_ts": f"{D}T08:16:00Z", "metric": "vibration", "value": "5.5"}),
        '{"event_id": "c", "source": "machine_sig',
    ]
    with open(os.path.join(landing, "gw-a.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    warehouse = os.path.join(tmp_dir, "wh")
    cli.main(["--jsonl", landing, "--warehouse", warehouse])
    wh = Warehouse(spark, warehouse)
    assert sorted((r.event_id, r.value) for r in wh.events.read().collect()) == [("a", 4.5), ("b", 5.5)]
    assert wh.rollup.read().first().sample_count == 2
    assert wh.dead_letters().count() == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_graph_build_scans_events_once(spark, data_dir):
    from millrace.operators import graph

    plan = _plan(graph.build_edges(q.event_table(spark, os.path.join(data_dir, "sf0.001"))))
    assert plan.count("FileScan") == 1


def test_reports_prune_event_kinds_and_use_no_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in (q.top_machines(spark, root), q.hourly_rollup(spark, root), q.work_order_backlog(spark, root)):
        plan = _plan(df)
        assert "PartitionFilters: [isnotnull(source" in plan
        assert "Python" not in plan and "ArrowEval" not in plan
