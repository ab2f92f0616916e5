"""Approximate operators stay within their stated error on brute-force answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from millrace.operators import sketches
from millrace.plans import queries as q


def test_heavy_hitters_bounds(spark):
    # Made-up item stream: one item with a third of the rows, a few mid-sized, a long tail.
    rows = [("hot",)] * 3000 + [(f"mid{i}",) for i in range(5) for _ in range(120)] + [(f"t{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "item string").repartition(7)
    n = df.count()
    exact = {r.item: r.n for r in df.groupBy("item").agg(F.count("*").alias("n")).collect()}
    got = {r.item: r.est_count for r in sketches.heavy_hitters(df, "item", 0.01, counters=200).collect()}
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in got
    for item, est in got.items():
        assert exact[item] >= 0.009 * n or est >= 0.01 * n - n / 201
        assert exact[item] - n / 201 <= est <= exact[item]


def test_heavy_machines_query_meets_its_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    sig = q.signal_table(spark, root)
    n = sig.count()
    exact = {r.machine_id: r.n for r in sig.groupBy("machine_id").agg(F.count("*").alias("n")).collect()}
    got = {r.machine_id: r.est_signals for r in q.approx_heavy_machines(spark, root).collect()}
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[m] >= 0.009 * n for m in got)
    assert all(abs(exact[m] - e) <= 0.001 * n for m, e in got.items())


def test_quantiles_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = q.approx_value_quantiles(spark, root).collect()
    values = {}
    for r in q.signal_table(spark, root).select("machine_id", "metric", "value").collect():
        values.setdefault((r.machine_id, r.metric), []).append(r.value)
    for r in got:
        vals = sorted(values[(r.machine_id, r.metric)])
        n = len(vals)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_active_sensors_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {(r.factory_id, r.day): (r.sensors, r.signals) for r in q.approx_active_sensors(spark, root).collect()}
    from millrace.operators.placement import place_signals
    from millrace.operators.rollup import signals

    events = q.event_table(spark, root)
    placed = place_signals(signals(events).filter(F.col("sensor_id").isNotNull()), events).filter(
        F.col("factory_id").isNotNull()
    )
    exact = {
        (r.factory_id, r.day): (r.s, r.n)
        for r in placed.groupBy("factory_id", F.to_date("event_ts").alias("day"))
        .agg(F.count_distinct("sensor_id").alias("s"), F.count("*").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    errors = [abs(got[k][0] - exact[k][0]) / exact[k][0] for k in exact]
    assert all(got[k][1] == exact[k][1] for k in exact)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
