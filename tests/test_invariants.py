"""Invariants: idempotent refreshes and results that do not depend on partitioning."""

from __future__ import annotations

import os

from millrace import schemas as S
from millrace.operators import graph, rollup, validation
from millrace.plans import jobs
from millrace.plans.warehouse import Warehouse
from millrace.sources import readers


def _bag(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_refreshes_are_idempotent(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.001")
    events = validation.stored_events(readers.read_landed_feed(spark, root))
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    jobs.seed(wh, stored_rollup=readers.read_rollup(spark, root), stored_edges=readers.read_edges(spark, root))
    rollup_cols = [c for c in S.ROLLUP_COLUMNS if c != "created_at"]
    edge_cols = [c for c in S.EDGE_COLUMNS if c != "created_at"]
    jobs.refresh_hourly(wh, events)
    jobs.refresh_graph(wh, events)
    first = (_bag(wh.rollup.read(), rollup_cols), _bag(wh.edges.read(), edge_cols))
    jobs.refresh_hourly(wh, events)
    jobs.refresh_graph(wh, events)
    assert (_bag(wh.rollup.read(), rollup_cols), _bag(wh.edges.read(), edge_cols)) == first


def test_counts_add_up(spark, data_dir):
    feed = readers.read_landed_feed(spark, os.path.join(data_dir, "sf0.001"))
    tagged = validation.tag_feed(feed)
    total = feed.count()
    dead = validation.dead_letters(tagged).count()
    valid = validation.valid_rows(tagged).count()
    assert total == valid + dead
    assert validation.stored_events(feed).count() <= valid


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    feed = readers.read_landed_feed(spark, root)
    before = spark.conf.get("spark.sql.shuffle.partitions")

    def run():
        events = validation.stored_events(feed)
        return (
            _bag(events, S.EVENT_KEYS),
            _bag(rollup.hourly_rollup(rollup.signals(events)), [c for c in S.ROLLUP_COLUMNS if c != "created_at"]),
            _bag(graph.build_edges(events), graph.EDGE_FIELDS),
        )

    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
