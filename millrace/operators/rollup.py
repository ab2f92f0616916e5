"""Hourly rollup of machine signals and its incremental refresh.

A bucket is (machine, metric, hour of event time); sensors are pooled. The
refresh follows a high-water mark on arrival time: the buckets that received a
signal within a look-back of the latest arrival are recomputed from all their
signals, however long ago those arrived, and upserted; other buckets are left as
they are. Aggregates are two-phase (partial before the shuffle), so a hot
machine costs one partial row per map task and bucket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import schemas as S
from millrace.functions import hour_of, ts_literal

DEFAULT_LOOKBACK = dt.timedelta(hours=2)


def signals(events: DataFrame) -> DataFrame:
    """Stored events of kind ``machine_signal``."""
    return events.filter(F.col("source") == F.lit(S.SIGNAL))


def with_bucket(sig: DataFrame) -> DataFrame:
    """Add ``hour_start``, the event time truncated to the hour."""
    return sig.withColumn("hour_start", hour_of("event_ts"))


def bucket_aggregates() -> list[Column]:
    """The rollup measures of one bucket."""
    return [
        F.count(F.lit(1)).alias("sample_count"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max("event_ts").alias("last_event_ts"),
    ]


def hourly_rollup(sig: DataFrame) -> DataFrame:
    """One row per bucket with at least one signal."""
    return with_bucket(sig).groupBy(*S.ROLLUP_KEY).agg(*bucket_aggregates())


def high_water_mark(sig: DataFrame, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Exactly one row: ``mark`` (latest arrival) and ``reprocess_from`` (mark - lookback)."""
    return sig.agg(F.max("ingestion_ts").alias("mark")).select(
        "mark", (F.col("mark") - F.lit(lookback)).alias("reprocess_from")
    )


def recent_arrivals(sig: DataFrame, lookback: dt.timedelta | None = DEFAULT_LOOKBACK) -> DataFrame:
    """Signals that arrived at or after ``mark - lookback``; all signals when ``lookback`` is None.

    The mark is a scalar subquery, evaluated once before the filter runs.
    """
    if lookback is None:
        return sig
    mark = sig.agg(F.max("ingestion_ts")).scalar()
    return sig.filter(F.col("ingestion_ts") >= mark - F.lit(lookback))


def dirty_buckets(sig: DataFrame, lookback: dt.timedelta | None = DEFAULT_LOOKBACK) -> DataFrame:
    """Distinct buckets holding a signal that arrived within the look-back."""
    return with_bucket(recent_arrivals(sig, lookback)).select(*S.ROLLUP_KEY).distinct()


def dirty_samples(sig: DataFrame, lookback: dt.timedelta | None = DEFAULT_LOOKBACK) -> DataFrame:
    """Every signal of a dirty bucket, however long ago it arrived.

    A semi join on the bucket key: the dirty keys are distinct, so it is the
    inner join of the refresh query without duplicating rows.
    """
    keyed = with_bucket(sig)
    return keyed.join(dirty_buckets(sig, lookback), S.ROLLUP_KEY, "left_semi")


def refreshed_buckets(
    sig: DataFrame,
    lookback: dt.timedelta | None = DEFAULT_LOOKBACK,
    date_partition: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Recomputed rows for the dirty buckets (all buckets when ``lookback`` is None).

    With ``date_partition`` naming a column that holds the date of ``event_ts``
    (the event table's partition column), the mark is taken first as a literal,
    so the scan for recent arrivals can skip row groups, and the re-read of the
    dirty buckets' samples is limited to the few dates they fall on. ``arrivals``
    (event_date, latest_arrival) spares the scans for the mark and of dates without
    recent arrivals.
    """
    if lookback is None:
        return hourly_rollup(sig)
    if date_partition is None:
        return dirty_samples(sig, lookback).groupBy(*S.ROLLUP_KEY).agg(*bucket_aggregates())
    mark = (sig.agg(F.max("ingestion_ts")) if arrivals is None else arrivals.agg(F.max("latest_arrival"))).first()[0]
    if mark is None:
        return hourly_rollup(sig.filter(F.lit(False)))
    since = ts_literal(mark - lookback)
    recent = sig.filter(F.col("ingestion_ts") >= since)
    if arrivals is not None:
        late = [r[0] for r in arrivals.filter(F.col("latest_arrival") >= since).select("event_date").collect()]
        recent = recent.filter(F.col(date_partition).isin(late))
    dirty = with_bucket(recent).select(*S.ROLLUP_KEY).distinct().persist()
    try:
        # The dates of the dirty buckets: a short list of partition values.
        dates = [r[0] for r in dirty.select(F.to_date("hour_start")).distinct().collect()]
    finally:
        dirty.unpersist()
    samples = with_bucket(sig.filter(F.col(date_partition).isin(dates))).join(
        with_bucket(recent).select(*S.ROLLUP_KEY).distinct(),
        S.ROLLUP_KEY,
        "left_semi",
    )
    return samples.groupBy(*S.ROLLUP_KEY).agg(*bucket_aggregates())


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Combine hourly rows into calendar days exactly.

    The day's mean weights each hour's mean by its count, over hours that have a mean.
    """
    weighted = F.when(F.col("avg_value").isNotNull(), F.col("avg_value") * F.col("sample_count"))
    weight = F.when(F.col("avg_value").isNotNull(), F.col("sample_count"))
    return (
        hourly.withColumn("day", F.to_date("hour_start"))
        .groupBy("machine_id", "metric", "day")
        .agg(
            F.sum("sample_count").alias("sample_count"),
            (F.sum(weighted) / F.sum(weight)).alias("avg_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.max("last_event_ts").alias("last_event_ts"),
            F.count(F.lit(1)).alias("hours"),
        )
    )


def _avg_agrees(a: Column, b: Column, rel: float = 1e-9) -> Column:
    both_null = a.isNull() & b.isNull()
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return both_null | F.coalesce(close, F.lit(False))


def rows_agree(left: str, right: str) -> Column:
    """True when two rollup rows (aliased ``left`` and ``right``) hold the same bucket values."""
    def col(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}")

    same = [col(left, c).eqNullSafe(col(right, c)) for c in ("sample_count", "min_value", "max_value", "last_event_ts")]
    cond = _avg_agrees(col(left, "avg_value"), col(right, "avg_value"))
    for s in same:
        cond = cond & s
    return cond


def rollup_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Each stored rollup row against a fresh computation of its bucket."""
    s, f = stored.alias("s"), fresh.alias("f")
    joined = s.join(f, S.ROLLUP_KEY, "left")
    status = (
        F.when(F.col("f.sample_count").isNull(), F.lit("no_events"))
        .when(rows_agree("s", "f"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        *S.ROLLUP_KEY,
        F.col("s.sample_count").alias("stored_count"),
        F.col("f.sample_count").alias("fresh_count"),
        status.alias("status"),
    )


def coverage_gap(refreshed: DataFrame, full: DataFrame) -> DataFrame:
    """Keys where an incremental rollup differs from a full rebuild.

    ``missing`` when only the full rebuild has the bucket, ``stale`` when both
    have it with different values.
    """
    r, b = refreshed.alias("r"), full.alias("b")
    joined = b.join(r, S.ROLLUP_KEY, "left")
    status = F.when(F.col("r.sample_count").isNull(), F.lit("missing")).when(
        ~rows_agree("r", "b"), F.lit("stale")
    )
    return joined.select(
        *S.ROLLUP_KEY,
        status.alias("status"),
        F.col("r.sample_count").alias("refresh_count"),
        F.col("b.sample_count").alias("full_count"),
    ).filter(F.col("status").isNotNull())


def unit_normalized_rollup(sig: DataFrame, conversions: DataFrame) -> DataFrame:
    """Hourly rollup with readings converted to one unit per metric.

    ``conversions`` has metric, unit, base_unit, factor and offset. Readings in a unit it
    does not list are counted under a null ``base_unit``, without values.
    """
    known = conversions.select("metric", "unit", "base_unit", "factor", "offset").dropDuplicates(["metric", "unit"])
    converted = sig.join(known, ["metric", "unit"], "left").withColumn(
        "value", F.col("value") * F.col("factor") + F.col("offset")
    )
    return converted.groupBy("machine_id", "metric", hour_of("event_ts").alias("hour_start"), "base_unit").agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max("event_ts").alias("last_event_ts"),
    )
