"""As-of placement: the line and factory a machine was on at a signal's time.

A signal takes the line and factory of its machine's latest metadata event at or
before its event time (ties: greatest arrival, then greatest event id);
metadata without a line is skipped. Spark has no as-of join, so this is a
sort within (machine, slice) partitions, a slice being a day or an hour:
metadata and signals are interleaved in time order and each signal takes the
last metadata seen. The placement in force at the start of a slice comes from a
small per-(machine, slice) grid, so a hot machine is split across slices
instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace import schemas as S
from millrace.operators.sequences import slice_of

_DAY = "_day"


def placement_rows(events: DataFrame) -> DataFrame:
    """Metadata events that can place a machine (they carry a line)."""
    return events.filter((F.col("source") == S.METADATA) & F.col("line_id").isNotNull()).select(
        "machine_id", "event_ts", "ingestion_ts", "event_id", "line_id", "factory_id"
    )


def place_signals(sig: DataFrame, events: DataFrame, unit: str = "hour") -> DataFrame:
    """Add ``line_id`` and ``factory_id`` from each signal's placement (null when none).

    The signal's own ``line_id`` and ``factory_id`` are replaced. ``unit`` is the
    slice of event time that partitions the sort: an hour, or a day for machines that
    send little.
    """
    meta = placement_rows(events)
    state = F.struct(F.col("line_id").alias("line_id"), F.col("factory_id").alias("factory_id"))
    order_key = F.struct("event_ts", "ingestion_ts", "event_id")

    sig_cols = [c for c in sig.columns if c not in ("line_id", "factory_id")]
    s = sig.select(*sig_cols).withColumn(_DAY, slice_of("event_ts", unit))
    m = meta.withColumn(_DAY, slice_of("event_ts", unit))

    # Placement in force at the end of each (machine, day) with metadata, and the
    # one carried into each later day from the latest earlier day.
    day_last = m.groupBy("machine_id", _DAY).agg(F.max_by(state, order_key).alias("_day_state"))
    days = s.select("machine_id", _DAY).distinct().join(day_last, ["machine_id", _DAY], "full")
    earlier = Window.partitionBy("machine_id").orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    carry = days.select(
        "machine_id", _DAY, F.last("_day_state", ignorenulls=True).over(earlier).alias("_carry")
    )

    # Inside a day: metadata sorts before signals at equal times, so metadata at
    # exactly the signal's time counts; later metadata rows of a tie win.
    tagged_sig = s.select(
        "machine_id",
        _DAY,
        "event_ts",
        F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("_ing"),
        F.lit(None).cast("string").alias("_eid"),
        F.lit(None).cast(state_type(events)).alias("_state"),
        F.struct(*[F.col(c) for c in sig_cols]).alias("_row"),
    )
    tagged_meta = m.select(
        "machine_id",
        _DAY,
        "event_ts",
        F.lit(0).alias("_kind"),
        F.col("ingestion_ts").alias("_ing"),
        F.col("event_id").alias("_eid"),
        state.alias("_state"),
        F.lit(None).cast(tagged_sig.schema["_row"].dataType).alias("_row"),
    )
    running = (
        Window.partitionBy("machine_id", _DAY)
        .orderBy("event_ts", "_kind", "_ing", "_eid")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = (
        tagged_sig.unionByName(tagged_meta)
        .withColumn("_local", F.last("_state", ignorenulls=True).over(running))
        .filter(F.col("_kind") == 1)
        .join(carry, ["machine_id", _DAY], "left")
    )
    final = F.coalesce("_local", "_carry")
    return placed.select("_row.*", final["line_id"].alias("line_id"), final["factory_id"].alias("factory_id"))


def state_type(events: DataFrame):
    """Type of the (line_id, factory_id) placement struct."""
    return events.select(F.struct("line_id", "factory_id")).schema.fields[0].dataType
