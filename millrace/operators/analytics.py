"""Operational questions over the stored event table.

Each function takes the typed event table (one row per event id) and returns a
DataFrame; parameters that the questions fix by default are keyword arguments.
Aggregations are grouped with partial aggregation before the shuffle, so a hot
machine does not turn into a hot task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace import schemas as S
from millrace.functions import hour_of, node_id, seconds_between
from millrace.operators.rollup import signals
from millrace.operators.spread import join_statistics

METRICS = ("vibration", "temperature", "pressure", "current", "rpm")


def work_orders(events: DataFrame) -> DataFrame:
    """Stored events of kind ``cmms_work_order``."""
    return events.filter(F.col("source") == F.lit(S.WORK_ORDER))


def top_machines(
    events: DataFrame,
    as_of: Column,
    metric: str = "vibration",
    window: dt.timedelta = dt.timedelta(hours=24),
    k: int = 5,
) -> DataFrame:
    """The ``k`` machines with the highest mean ``metric`` since ``as_of - window``.

    No upper bound on time, so readings stamped after ``as_of`` count. Ties go
    to the lower machine id. The top-k is a bounded sort (TakeOrderedAndProject).
    An ``event_date`` column, when present, prunes the dates before the window.
    """
    since = as_of - F.lit(window)
    recent = signals(events).filter((F.col("metric") == F.lit(metric)) & (F.col("event_ts") >= since))
    if "event_date" in events.columns:
        # The date partition of the event table: only dates from the window on are read.
        recent = recent.filter(F.col("event_date") >= F.to_date(since))
    per_machine = recent.groupBy("machine_id").agg(
        F.avg("value").alias("avg_vibration"), F.count(F.lit(1)).alias("sample_count")
    )
    top = per_machine.orderBy(F.desc("avg_vibration"), F.asc("machine_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("avg_vibration"), F.asc("machine_id")))
    return top.select(rank.alias("rank"), "machine_id", "avg_vibration", "sample_count")


def open_high_orders(events: DataFrame, status: str = "open", priority: str = "high") -> DataFrame:
    """Work-order rows reported with exactly ``status`` and ``priority``."""
    return work_orders(events).filter(
        (F.col("status") == F.lit(status)) & (F.col("priority") == F.lit(priority))
    )


def work_order_backlog(events: DataFrame, more_than: int = 1) -> DataFrame:
    """Machines with more than ``more_than`` distinct orders ever reported open at high priority."""
    return (
        open_high_orders(events)
        .groupBy("machine_id")
        .agg(F.count_distinct("work_order_id").alias("open_high_priority_count"))
        .filter(F.col("open_high_priority_count") > more_than)
    )


def silent_machines(events: DataFrame, as_of: Column, quiet: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Machines whose last signal is before ``as_of - quiet``."""
    return (
        signals(events)
        .groupBy("machine_id")
        .agg(F.max("event_ts").alias("last_signal_ts"))
        .filter(F.col("last_signal_ts") < as_of - F.lit(quiet))
    )


def work_order_status(events: DataFrame) -> DataFrame:
    """Latest reported status and first open time of every work order."""
    wo = work_orders(events).filter(F.col("work_order_id").isNotNull())
    order = F.struct("event_ts", "ingestion_ts", "event_id")
    return wo.groupBy("work_order_id").agg(
        F.max_by(F.struct("machine_id", "status"), order).alias("_l"),
        F.count(F.lit(1)).alias("reports"),
        F.min(F.when(F.col("status") == "open", F.col("event_ts"))).alias("first_open_ts"),
    ).select("work_order_id", "_l.machine_id", "_l.status", "reports", "first_open_ts")


def repaired_orders(events: DataFrame) -> DataFrame:
    """Orders with their first open report and the first close from then on."""
    wo = work_orders(events).filter(F.col("work_order_id").isNotNull())
    opened = wo.filter(F.col("status") == "open").groupBy("work_order_id").agg(
        F.min_by(F.struct("machine_id", "priority"), F.struct("event_ts", "event_id")).alias("_o"),
        F.min("event_ts").alias("opened"),
    )
    closes = wo.filter(F.col("status") == "closed").select("work_order_id", F.col("event_ts").alias("closed_ts"))
    closed = (
        closes.join(opened.select("work_order_id", "opened"), "work_order_id")
        .filter(F.col("closed_ts") >= F.col("opened"))
        .groupBy("work_order_id")
        .agg(F.min("closed_ts").alias("closed"))
    )
    return opened.join(closed, "work_order_id").select(
        "work_order_id", "_o.machine_id", "_o.priority", "opened", "closed"
    )


def repair_times(events: DataFrame) -> DataFrame:
    """Hours from first open to first close per order, summarised per machine and priority."""
    hours = seconds_between("opened", "closed") / F.lit(3600.0)
    return (
        repaired_orders(events)
        .select("machine_id", "priority", hours.alias("h"))
        .groupBy("machine_id", "priority")
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("h").alias("mean_hours"), F.max("h").alias("max_hours"))
    )


def repair_effect(events: DataFrame) -> DataFrame:
    """Mean vibration in the day before an order opened and the day after it closed.

    Whole hours of a day come from hourly sums; only the hours at its two ends are
    joined to single readings, so orders of a busy machine do not each read its day.
    """
    day, hour = F.expr("INTERVAL 24 HOURS"), F.expr("INTERVAL 1 HOUR")
    orders = repaired_orders(events)
    spans = orders.select(
        "work_order_id",
        "machine_id",
        F.inline(
            F.array(
                F.struct(F.lit("before").alias("side"), (F.col("opened") - day).alias("start"), F.col("opened").alias("end")),
                F.struct(F.lit("after").alias("side"), F.col("closed").alias("start"), (F.col("closed") + day).alias("end")),
            )
        ),
    )
    cells = spans.withColumn("hour_start", F.explode(F.sequence(hour_of("start"), hour_of("end"), hour)))
    whole = (F.col("hour_start") >= F.col("start")) & (F.col("hour_start") + hour <= F.col("end"))
    readings = signals(events).filter(F.col("metric") == "vibration").select(
        "machine_id", hour_of("event_ts").alias("hour_start"), "event_ts", "value"
    )
    hourly = readings.groupBy("machine_id", "hour_start").agg(F.count("value").alias("n"), F.sum("value").alias("total"))
    keys = ["machine_id", "hour_start"]
    ends = cells.filter(~whole).join(readings, keys).filter(
        (F.col("event_ts") >= F.col("start")) & (F.col("event_ts") < F.col("end"))
    )
    parts = cells.filter(whole).join(hourly, keys).select("work_order_id", "side", "n", "total").unionByName(
        ends.select("work_order_id", "side", F.lit(1).cast("bigint").alias("n"), F.col("value").alias("total"))
    )
    aggs = []
    for side in ("before", "after"):
        n, total = [F.sum(F.when(F.col("side") == side, F.col(c))) for c in ("n", "total")]
        aggs += [F.coalesce(n, F.lit(0)).alias(f"samples_{side}"), F.try_divide(total, n).alias(f"avg_{side}")]
    found = parts.groupBy("work_order_id").agg(*aggs)
    return orders.join(found, "work_order_id", "left").select(
        "work_order_id", "machine_id", "opened", "closed",
        F.coalesce("samples_before", F.lit(0)).cast("bigint").alias("samples_before"), "avg_before",
        F.coalesce("samples_after", F.lit(0)).cast("bigint").alias("samples_after"), "avg_after",
        F.try_divide("avg_after", "avg_before").alias("ratio"),
    )


def sensor_disagreement(events: DataFrame) -> DataFrame:
    """Each sensor's hourly level beside that of the machine's other sensors for the metric.

    Only hours with readings of both count. Peers are summed from the sensors before and
    after a sensor, not by subtracting it from the total, so a huge reading costs no digits.
    """
    place = ["machine_id", "metric", "hour_start"]
    levels = (
        signals(events)
        .filter(F.col("sensor_id").isNotNull())
        .groupBy("machine_id", "metric", hour_of("event_ts").alias("hour_start"), "sensor_id")
        .agg(F.count("value").alias("n"), F.sum("value").alias("total"))
    )
    order = Window.partitionBy(*place).orderBy("sensor_id")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)

    def others(c: str) -> Column:
        return F.coalesce(F.sum(c).over(before), F.lit(0)) + F.coalesce(F.sum(c).over(after), F.lit(0))

    shared = levels.select(
        "sensor_id", "machine_id", "metric",
        (F.col("total") / F.col("n")).alias("level"),
        F.try_divide(others("total"), others("n")).alias("peers"),
    ).filter(F.col("peers").isNotNull())
    return (
        shared.groupBy("sensor_id", "machine_id", "metric")
        .agg(F.count(F.lit(1)).alias("shared_hours"), F.avg("level").alias("sensor_avg"), F.avg("peers").alias("peers_avg"))
        .withColumn("ratio", F.try_divide("sensor_avg", "peers_avg"))
    )


def backlog_by_line(events: DataFrame, edges: DataFrame) -> DataFrame:
    """Open high-priority orders counted per line through machine-to-line edges."""
    orders = (
        open_high_orders(events)
        .filter(F.col("work_order_id").isNotNull())
        .select(node_id("machine", "machine_id").alias("machine_node"), "machine_id", "work_order_id")
        .distinct()
    )
    on_line = edges.filter(
        (F.col("relationship") == "BELONGS_TO") & (F.col("source_node_type") == "machine")
    ).select(F.col("source_node_id").alias("machine_node"), F.col("target_node_id").alias("line_node")).distinct()
    return (
        orders.join(on_line, "machine_node")
        .groupBy("line_node")
        .agg(F.count_distinct("machine_id").alias("machines"), F.count_distinct("work_order_id").alias("orders"))
    )


def event_count_cube(events: DataFrame) -> DataFrame:
    """Events and distinct machines by source and day, with per-source subtotals and a total."""
    return (
        events.withColumn("day", F.to_date("event_ts"))
        .rollup("source", "day")
        .agg(
            (F.grouping("source") + F.grouping("day")).alias("level"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("machine_id").alias("machines"),
        )
        .select(F.col("level").cast("int").alias("level"), "source", "day", "events", "machines")
    )


def daily_top_talkers(events: DataFrame, k: int = 3) -> DataFrame:
    """Per day, machines ranked by signals with dense ranks; ranks up to ``k``."""
    per = (
        signals(events)
        .withColumn("day", F.to_date("event_ts"))
        .groupBy("day", "machine_id")
        .agg(F.count(F.lit(1)).alias("signals"))
    )
    rank = F.dense_rank().over(Window.partitionBy("day").orderBy(F.desc("signals")))
    return per.withColumn("rank", rank).filter(F.col("rank") <= k)


def clock_skew_report(events: DataFrame, far: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Per machine: events stamped as arriving before they happened, or implausibly late."""
    lag = seconds_between("event_ts", "ingestion_ts")
    flagged = events.select(
        "machine_id",
        "ingestion_ts",
        lag.alias("lag"),
    )
    return (
        flagged.groupBy("machine_id")
        .agg(
            F.count_if(F.col("lag") < 0).alias("negative_lag"),
            F.count_if(F.col("lag") > far.total_seconds()).alias("far_future"),
            F.min(F.when(F.col("lag") < 0, F.col("lag"))).alias("worst_negative_s"),
            F.max("ingestion_ts").alias("latest_ingestion_ts"),
        )
        .filter((F.col("negative_lag") + F.col("far_future")) > 0)
    )


def ingestion_lag_stats(events: DataFrame, late: float = 7200.0) -> DataFrame:
    """Per machine and event day: mean and worst arrival lag, late and skewed events."""
    lag = seconds_between("event_ts", "ingestion_ts")
    return (
        events.select("machine_id", F.to_date("event_ts").alias("day"), lag.alias("lag"))
        .groupBy("machine_id", "day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg("lag").alias("avg_lag_s"),
            F.max("lag").alias("max_lag_s"),
            F.count_if(F.col("lag") > late).alias("late_events"),
            F.count_if(F.col("lag") < 0).alias("skewed_events"),
        )
    )


def unit_conflicts(events: DataFrame) -> DataFrame:
    """Machine metrics reported in more than one unit."""
    return (
        signals(events)
        .groupBy("machine_id", "metric")
        .agg(F.array_sort(F.collect_set("unit")).alias("units"), F.count(F.lit(1)).alias("signals"))
        .filter(F.size("units") >= 2)
    )


def zscore_outliers(events: DataFrame, threshold: float = 3.0, min_count: int = 10) -> DataFrame:
    """Readings more than ``threshold`` population deviations from their machine metric's mean.

    Group statistics come from one aggregate and are joined back on the group key.
    """
    sig = signals(events)
    stats = (
        sig.groupBy("machine_id", "metric")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd"))
        .filter((F.col("_n") >= min_count) & (F.col("_sd") > 0))
    )
    z = (F.col("value") - F.col("_mean")) / F.col("_sd")
    return (
        join_statistics(sig, stats, ["machine_id", "metric"])
        .filter(F.abs(F.col("value") - F.col("_mean")) > F.lit(threshold) * F.col("_sd"))
        .select("event_id", "machine_id", "metric", "event_ts", "value", z.alias("z"))
    )


def stale_sensors(events: DataFrame, as_of: Column, stale: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Sensors whose last reading is more than ``stale`` before ``as_of``."""
    sig = signals(events).filter(F.col("sensor_id").isNotNull())
    last = sig.groupBy("sensor_id").agg(
        F.max_by(F.struct("event_ts", "machine_id"), F.struct("event_ts", "event_id")).alias("_l")
    )
    return last.select("sensor_id", "_l.machine_id", F.col("_l.event_ts").alias("last_ts")).filter(
        F.col("last_ts") < as_of - F.lit(stale)
    )


def machine_registry(events: DataFrame) -> DataFrame:
    """Latest placement and type of every machine, from its most recent metadata event."""
    meta = events.filter(F.col("source") == F.lit(S.METADATA))
    return meta.groupBy("machine_id").agg(
        F.max_by(
            F.struct("line_id", "factory_id", "machine_type", "event_ts"),
            F.struct("event_ts", "ingestion_ts", "event_id"),
        ).alias("_l"),
        F.count(F.lit(1)).alias("metadata_events"),
    ).select(
        "machine_id",
        "_l.line_id",
        "_l.factory_id",
        "_l.machine_type",
        F.col("_l.event_ts").alias("as_of_ts"),
        "metadata_events",
    )


def hourly_metric_pivot(events: DataFrame) -> DataFrame:
    """One row per machine and hour with the mean of each known metric side by side.

    Conditional averages in one aggregate; metric spellings other than the known
    ones are ignored.
    """
    sig = signals(events).filter(F.col("metric").isin(*METRICS))
    means = [F.avg(F.when(F.col("metric") == m, F.col("value"))).alias(f"{m}_avg") for m in METRICS]
    return sig.withColumn("hour_start", hour_of("event_ts")).groupBy("machine_id", "hour_start").agg(*means)


def vibration_temperature_correlation(pivot: DataFrame, min_hours: int = 3) -> DataFrame:
    """Per machine, Pearson correlation of hourly mean vibration and temperature."""
    both = pivot.filter(F.col("vibration_avg").isNotNull() & F.col("temperature_avg").isNotNull())
    agg = both.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.corr("vibration_avg", "temperature_avg").alias("_r"),
        F.var_pop("vibration_avg").alias("_vv"),
        F.var_pop("temperature_avg").alias("_vt"),
    )
    ok = (F.col("hours") >= min_hours) & (F.col("_vv") > 0) & (F.col("_vt") > 0)
    return agg.select("machine_id", "hours", F.when(ok, F.col("_r")).alias("pearson"))


def vibration_trend(pivot: DataFrame, origin: str = "2026-03-02 00:00:00", min_hours: int = 24) -> DataFrame:
    """Per machine, ordinary least-squares trend of hourly mean vibration over days.

    Sums of x, y, x*x, x*y and y*y per machine give slope, intercept and r2 in one
    aggregate; ``x`` is measured from ``origin`` to keep the sums well conditioned.
    """
    origin_ts = F.lit(origin).cast("timestamp_ntz")
    x = seconds_between(origin_ts, "hour_start") / F.lit(86400.0)
    pts = pivot.filter(F.col("vibration_avg").isNotNull()).select(
        "machine_id", x.alias("x"), F.col("vibration_avg").alias("y")
    )
    agg = pts.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("sxy"),
        F.var_pop("x").alias("sxx"),
        F.var_pop("y").alias("syy"),
    ).filter(F.col("hours") >= min_hours)
    slope = F.col("sxy") / F.col("sxx")
    r2 = F.when(F.col("syy") > 0, (F.col("sxy") * F.col("sxy")) / (F.col("sxx") * F.col("syy")))
    return agg.select(
        "machine_id",
        "hours",
        slope.alias("slope_per_day"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )


def gateway_quality(tagged: DataFrame) -> DataFrame:
    """Per gateway and landing day: rows, rejected rows, resent ids and arrival lag of valid rows.

    The gateway and the landing day are read from the landed file's name
    (``.../dt=<day>/.../gw-<gateway>.jsonl``), so a gateway that starts sending
    junk, resending or stamping late shows up on the day it began.
    """
    valid = F.col("reason") == F.lit("")
    lag = seconds_between("event_ts", "ingestion_ts")
    return (
        tagged.withColumn("gateway", F.regexp_extract("feed_file", r"gw-([^/]*?)\.jsonl$", 1))
        .withColumn("landing_day", F.regexp_extract("feed_file", r"dt=([^/]*)", 1))
        .groupBy("gateway", "landing_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~valid).alias("dead_rows"),
            (F.count_if(valid) - F.count_distinct(F.when(valid, F.col("event_id")))).alias("repeated_valid_rows"),
            F.avg(F.when(valid, lag)).alias("avg_lag_s"),
            F.max(F.when(valid, lag)).alias("max_lag_s"),
        )
    )


def machine_health(
    events: DataFrame, as_of: Column, quiet: dt.timedelta = dt.timedelta(hours=1),
    window: dt.timedelta = dt.timedelta(hours=24),
) -> DataFrame:
    """One operational row per machine seen in the stored events.

    Latest placement (from its most recent metadata), last signal time and
    whether it has been quiet for ``quiet`` before ``as_of``, its mean vibration
    since ``as_of - window``, and its distinct work orders ever reported open at
    high priority. Every part is one grouped aggregate on machine id; the parts
    are joined on that key.
    """
    machines = events.select("machine_id").distinct()
    placement = machine_registry(events).select("machine_id", "line_id", "factory_id")
    sig = signals(events)
    last = sig.groupBy("machine_id").agg(F.max("event_ts").alias("last_signal_ts"))
    recent = (
        sig.filter((F.col("metric") == "vibration") & (F.col("event_ts") >= as_of - F.lit(window)))
        .groupBy("machine_id")
        .agg(F.avg("value").alias("recent_vibration"))
    )
    orders = open_high_orders(events).groupBy("machine_id").agg(
        F.count_distinct("work_order_id").alias("open_high_orders")
    )
    out = (
        machines.join(placement, "machine_id", "left")
        .join(last, "machine_id", "left")
        .join(recent, "machine_id", "left")
        .join(orders, "machine_id", "left")
    )
    return out.select(
        "machine_id",
        "line_id",
        "factory_id",
        "last_signal_ts",
        (F.col("last_signal_ts") < as_of - F.lit(quiet)).alias("silent"),
        "recent_vibration",
        F.coalesce("open_high_orders", F.lit(0)).cast("bigint").alias("open_high_orders"),
    )


def sensor_reassignments(events: DataFrame) -> DataFrame:
    """Sensors that reported for more than one machine, one row per (sensor, machine).

    Each row has the first and last reading on that machine, the readings, and
    its position among the sensor's machines by first reading, so a real move
    (one machine after another) reads apart from mislabelled readings (machines
    interleaved in time). One aggregate per (sensor, machine), then a window over
    a sensor's few machines.
    """
    from pyspark.sql import Window as W

    per = (
        signals(events)
        .filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", "machine_id")
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count(F.lit(1)).alias("readings"),
        )
    )
    by_sensor = W.partitionBy("sensor_id")
    ordered = by_sensor.orderBy("first_ts", "machine_id")
    return (
        per.withColumn("machines", F.count(F.lit(1)).over(by_sensor))
        .filter(F.col("machines") > 1)
        .select(
            "sensor_id",
            "machine_id",
            F.row_number().over(ordered).cast("int").alias("position"),
            "first_ts",
            "last_ts",
            "readings",
        )
    )
