"""Ordered, per-machine operators that stay balanced when one machine is hot.

A plain window partitioned by machine puts all of a machine's rows in one task.
These operators partition by (machine, slice) instead, where a slice is a day
or an hour of event time, and carry what crosses a slice boundary (the previous
signal time, the open session) through a small per-(machine, slice) grid, so a
machine that sends a third of all rows is spread over as many tasks as it has
slices. Hours are the default; day slices suit rows that are hourly already, for
which an hourly grid would be as large as the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import epoch_micros, hour_of, seconds_between

DAY = "_slice"


def slice_of(ts: str, unit: str = "hour") -> Column:
    """The day or hour of a wall-clock time, as a sortable value."""
    if unit == "day":
        return F.to_date(ts)
    if unit == "hour":
        return hour_of(ts)
    raise ValueError(f"unknown slice unit: {unit}")


def _with_day(df: DataFrame, ts: str, unit: str = "hour") -> DataFrame:
    return df.withColumn(DAY, slice_of(ts, unit))


def with_previous_time(
    df: DataFrame, keys: list[str], ts: str, out: str = "prev_ts", unit: str = "hour"
) -> DataFrame:
    """Add the time of the previous row of the same key (ordered by ``ts``), null for the first.

    Inside a slice the previous row comes from a window over (key, slice); the
    first row of a slice takes the latest time of the key's previous slice with rows.
    """
    d = _with_day(df, ts, unit)
    in_day = Window.partitionBy(*keys, DAY).orderBy(ts)
    local = d.withColumn("_local_prev", F.lag(ts).over(in_day))
    grid = d.groupBy(*keys, DAY).agg(F.max(ts).alias("_day_last"))
    by_day = Window.partitionBy(*keys).orderBy(DAY)
    carry = grid.select(*keys, DAY, F.lag("_day_last").over(by_day).alias("_carry"))
    return (
        local.join(carry, [*keys, DAY])
        .withColumn(out, F.coalesce("_local_prev", "_carry"))
        .drop("_local_prev", "_carry", DAY)
    )


def sessions(df: DataFrame, keys: list[str], ts: str, gap: dt.timedelta, unit: str = "hour") -> DataFrame:
    """Tag rows with ``session_start``: a new session starts after a gap over ``gap``.

    The start of a row's session is the latest session start at or before it; a
    session open at the end of a slice is carried into the next through the grid.
    """
    prev = with_previous_time(df, keys, ts, unit=unit)
    starts = F.col("prev_ts").isNull() | (F.col(ts) > F.col("prev_ts") + F.lit(gap))
    d = _with_day(prev.withColumn("_start", F.when(starts, F.col(ts))), ts, unit)
    # A range frame takes rows with equal times together, so ties share a session
    # whichever of them the previous-time window saw first.
    running = Window.partitionBy(*keys, DAY).orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.withColumn("_local_start", F.max("_start").over(running))
    grid = d.groupBy(*keys, DAY).agg(F.max("_start").alias("_day_start"))
    by_day = Window.partitionBy(*keys).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    carry = grid.select(*keys, DAY, F.max("_day_start").over(by_day).alias("_carry_start"))
    return (
        local.join(carry, [*keys, DAY])
        .withColumn("session_start", F.coalesce("_local_start", "_carry_start"))
        .drop("_start", "_local_start", "_carry_start", DAY)
    )


def trailing_window_stats(
    rows: DataFrame,
    keys: list[str],
    ts: str,
    value: str,
    span: dt.timedelta,
    include_current: bool,
    is_member: Column | None = None,
    slices: int = 24,
) -> DataFrame:
    """Count, mean and max of ``value`` over members of the same key within a trailing span.

    With ``include_current`` the span is ``(ts - span, ts]``, else ``[ts - span, ts)``.
    ``is_member`` marks rows that contribute (all rows by default); every row gets
    the statistics.

    Time is cut into slices, ``slices`` to a span, and a task handles one (key, slice).
    What a row looks back on is the start of its own slice, the whole slices before
    it, which come as one total each, and the end of the slice that the span begins
    in. Each of these only grows along its order, so no value is added up again for
    every row.
    """
    width, rest = divmod(span // dt.timedelta(microseconds=1), slices)
    if slices < 2 or rest:
        raise ValueError("the span must divide into two or more equal slices")
    micros = epoch_micros(ts)
    at = F.pmod(micros, F.lit(width).cast("long"))
    v = F.col(value) if is_member is None else F.when(is_member, F.col(value))
    own = rows.select(
        "*", F.lit(True).alias("_own"), (micros - at).alias("_slice"), at.alias("_at"),
        v.isNotNull().cast("long").alias("_n"), v.alias("_sum"), v.alias("_max"),
    )
    members = own.filter("_n = 1")
    oldest = members.select(*keys, (F.col("_slice") + slices * width).alias("_slice"), "_at", F.col("_sum").alias("_old"))
    later = F.explode(F.sequence(F.col("_slice") + width, F.col("_slice") + (slices - 1) * width, F.lit(width).cast("long")))
    whole = (
        members.groupBy(*keys, "_slice")
        .agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"), F.max("_max").alias("_max"))
        .select(*keys, later.alias("_slice"), F.lit(-1).cast("long").alias("_at"), "_n", "_sum", "_max")
    )
    both = own.unionByName(oldest, allowMissingColumns=True).unionByName(whole, allowMissingColumns=True)
    in_slice, start = Window.partitionBy(*keys, "_slice"), Window.unboundedPreceding
    recent = in_slice.orderBy("_at").rangeBetween(start, 0 if include_current else -1)
    old = in_slice.orderBy(F.desc("_at")).rangeBetween(start, -1 if include_current else 0)
    parts = both.select(
        "*",
        F.sum("_n").over(recent).alias("_n1"), F.sum("_sum").over(recent).alias("_sum1"), F.max("_max").over(recent).alias("_max1"),
        F.count("_old").over(old).alias("_n2"), F.sum("_old").over(old).alias("_sum2"), F.max("_old").over(old).alias("_max2"),
    ).filter("_own")
    count = F.coalesce("_n1", F.lit(0)) + F.col("_n2")
    total = F.coalesce("_sum1", F.lit(0.0)) + F.coalesce("_sum2", F.lit(0.0))
    return parts.select(
        *rows.columns,
        count.alias("window_count"),
        F.when(count > 0, total / count).alias("window_avg"),
        F.greatest("_max1", "_max2").alias("window_max"),
    )


def gaps_between(
    df: DataFrame, keys: list[str], ts: str, threshold: dt.timedelta, unit: str = "hour"
) -> DataFrame:
    """Consecutive rows of a key more than ``threshold`` apart: (``gap_from``, ``gap_to``, seconds)."""
    prev = with_previous_time(df.select(*keys, ts), keys, ts, unit=unit)
    return prev.filter(F.col(ts) > F.col("prev_ts") + F.lit(threshold)).select(
        *keys,
        F.col("prev_ts").alias("gap_from"),
        F.col(ts).alias("gap_to"),
        seconds_between("prev_ts", ts).alias("gap_seconds"),
    )
