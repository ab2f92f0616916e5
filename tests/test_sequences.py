"""Per-machine ordered operators split by day agree with a brute-force walk."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from millrace.operators import sequences
from millrace.operators.spread import join_statistics


def _rows(seed=3):
    # Made-up signal times: one busy machine across several midnights, one sparse one.
    rng = random.Random(seed)
    out = []
    t = dt.datetime(2026, 3, 1, 20, 0, 0)
    for i in range(600):
        t += dt.timedelta(minutes=rng.choice([0, 1, 5, 12, 29, 30, 31, 45, 70, 200]))
        out.append(("M-hot", t, float(rng.randint(1, 9)), f"e{i}"))
    t = dt.datetime(2026, 3, 2, 23, 50, 0)
    for i, gap in enumerate([0, 20, 15, 600, 5]):
        t += dt.timedelta(minutes=gap)
        out.append(("M-cold", t, 1.0, f"c{i}"))
    return out


def _df(spark):
    return spark.createDataFrame(_rows(), "machine_id string, event_ts timestamp_ntz, value double, event_id string")


def _brute_sessions(rows, gap):
    by = {}
    for m, t, *_ in rows:
        by.setdefault(m, []).append(t)
    out = set()
    for m, ts in by.items():
        ts.sort()
        start = prev = None
        for t in ts:
            if prev is None or t - prev > gap:
                start = t
            out.add((m, t, start))
            prev = t
    return out


def test_sessions_cross_midnight(spark):
    gap = dt.timedelta(minutes=30)
    for unit in ("day", "hour"):
        got = {
            (r.machine_id, r.event_ts, r.session_start)
            for r in sequences.sessions(_df(spark), ["machine_id"], "event_ts", gap, unit=unit).collect()
        }
        assert got == _brute_sessions(_rows(), gap)


def test_gaps_cross_midnight(spark):
    rows = _rows()
    by = {}
    for m, t, *_ in rows:
        by.setdefault(m, []).append(t)
    want = set()
    for m, ts in by.items():
        ts.sort()
        for a, b in zip(ts, ts[1:]):
            if b - a > dt.timedelta(hours=1):
                want.add((m, a, b, (b - a).total_seconds()))
    for unit in ("day", "hour"):
        got = {
            (r.machine_id, r.gap_from, r.gap_to, r.gap_seconds)
            for r in sequences.gaps_between(_df(spark), ["machine_id"], "event_ts", dt.timedelta(hours=1), unit=unit).collect()
        }
        assert got == want


def test_trailing_window_crosses_slices(spark):
    rows = _rows()
    for slices, span in ((2, dt.timedelta(hours=24)), (24, dt.timedelta(hours=24)), (3, dt.timedelta(minutes=45))):
        for current in (True, False):
            stats = sequences.trailing_window_stats(
                _df(spark), ["machine_id"], "event_ts", "value", span, current, F.col("value") != 5, slices
            )
            got = {r.event_id: (r.window_count, r.window_avg, r.window_max) for r in stats.collect()}
            assert len(got) == len(rows)
            for m, t, _, eid in rows:
                inside = (lambda x: t - span < x <= t) if current else (lambda x: t - span <= x < t)
                vals = [v for m2, t2, v, _ in rows if m2 == m and v != 5 and inside(t2)]
                c, a, mx = got[eid]
                assert c == len(vals)
                assert (a, mx) == (None, None) if not vals else abs(a - sum(vals) / c) < 1e-9 and mx == max(vals)


def test_statistics_of_a_hot_key_are_joined_in_parts(spark):
    rows = _df(spark)
    stats = rows.groupBy("machine_id").agg(F.count("*").alias("n"))
    joined = join_statistics(rows, stats, ["machine_id"])
    assert sorted(joined.collect()) == sorted(rows.join(stats, "machine_id").collect())


def test_placement_same_by_day_or_hour(spark, data_dir):
    import os

    from millrace.operators.placement import place_signals
    from millrace.operators.rollup import signals
    from millrace.plans import queries as q

    events = q.event_table(spark, os.path.join(data_dir, "sf0.001"))
    cols = ["event_id", "line_id", "factory_id"]
    by_day = sorted(tuple(r) for r in place_signals(signals(events), events, "day").select(*cols).collect())
    by_hour = sorted(tuple(r) for r in place_signals(signals(events), events, "hour").select(*cols).collect())
    assert by_day == by_hour
