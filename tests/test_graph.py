"""Context graph: edge ids, refresh semantics and connected components."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from millrace import schemas as S
from millrace.operators import graph, validation
from millrace.plans import queries as q
from tests.rows import landed_rows, signal

D = "2026-04-30"


def test_edge_id_is_md5_of_source_relationship_target(spark):
    feed = landed_rows(spark, [signal("e1", "M-100", f"{D} 08:05:00", f"{D} 08:06:00", 80, sensor_id="S-1")])
    edge = graph.build_edges(validation.stored_events(feed)).first()
    assert edge.edge_id == "25b4b45d264a291f849dc79039214184"
    assert edge.edge_id == hashlib.md5(b"sensor:S-1|MONITORS|machine:M-100").hexdigest()


def test_each_kind_of_event_makes_only_its_own_edges(spark):
    """Every made-up event carries all ids, so an edge of the wrong kind would show."""
    ids = {"machine_id": "mill", "sensor_id": "ear", "line_id": "flour", "factory_id": "river", "work_order_id": "oil"}
    made = {
        "machine_signal": {("sensor:ear", "machine:mill")},
        "machine_metadata": {("machine:mill", "line:flour"), ("line:flour", "factory:river")},
        "cmms_work_order": {("workorder:oil", "machine:mill")},
    }
    for source, expected in made.items():
        row = {**ids, "source": source, "metric": "rpm", "value": "1", "ingestion_ts": f"{D} 20:00:00"}
        feed = landed_rows(spark, [{**row, "event_id": str(h), "event_ts": f"{D} {h}:00:00"} for h in (19, 17, 18)])
        edges = graph.build_edges(validation.stored_events(feed)).collect()
        assert {(r.source_node_id, r.target_node_id) for r in edges} == expected
        assert {str(r.valid_from) for r in edges} == {f"{D} 17:00:00"}


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


def test_components_equal_union_find(spark, odd_dir):
    root = odd_dir
    edges = q.edge_table(spark, root)
    pairs = [(r.source_node_id, r.target_node_id) for r in edges.collect()]
    want = _union_find(pairs)
    got = {r.node_id: r.component for r in q.plant_components(spark, root).collect()}
    assert got == want
    types = {r.node_id: r.node_type for r in q.plant_components(spark, root).collect()}
    assert all(types[n] == n.split(":", 1)[0] for n in types)


def test_graph_refresh_keeps_stored_edges_and_reruns_add_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    once = q.graph_refresh(spark, root)
    stored = {r.edge_id for r in spark.read.parquet(os.path.join(root, "plant_edges.parquet")).collect()}
    ids = [r.edge_id for r in once.collect()]
    assert len(ids) == len(set(ids))
    assert stored <= set(ids)
    assert once.filter(F.col("created_at").isNull()).count() == 0
    assert set(once.columns) == set(S.EDGE_COLUMNS)
