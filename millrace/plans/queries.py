"""Named queries over a folder of plant tables.

Every function takes ``(spark, root)``, where ``root`` holds ``plant_events``,
``feed_lines``, ``signal_hourly`` and ``plant_edges`` as Parquet, and returns a
DataFrame. Queries over the stored event table derive it from the landed feed
with the same rules as the file-by-file ingest; queries that maintain a table
(ingest, refreshes) run the job into a fresh warehouse under the session's
checkpoint folder and return the table it leaves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace import schemas as S
from millrace.functions import blank_to_null, hour_of, lenient_timestamp, ts_literal
from millrace.operators import alerts, analytics, graph, quality, rollup, sequences, sketches, validation
from millrace.operators.placement import place_signals
from millrace.plans import corrections, history, jobs, upkeep
from millrace.plans.retention import purge_events
from millrace.plans.warehouse import Warehouse
from millrace.sources.store import conform, replace_by_key
from millrace.session import fresh_dir, materialized
from millrace.sources import readers
from millrace.sources.readers import table_path

# Default parameters of the reports.
REPORT_AS_OF = "2026-03-16 00:00:00"
GRAPH_AS_OF = "2026-03-09 00:00:00"
CONTEXT_MACHINE = "M-000-00017"
TREND_ORIGIN = "2026-03-02 00:00:00"


# --- inputs ---------------------------------------------------------------


def landed(spark: SparkSession, root: str) -> DataFrame:
    return readers.read_landed_feed(spark, root)


TAGGED = T.StructType(
    [T.StructField("feed_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + S.EVENTS.fields
    + [T.StructField("reason", T.StringType())]
)


def tagged_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row typed and tagged with its reasons.

    Typing parses two timestamps and a number per row; it is done once per
    session and landed feed and kept as a Parquet table under the checkpoint
    folder for the queries that start from the validated feed.
    """
    def build() -> DataFrame:
        return validation.tag_feed(landed(spark, root)).select(*[f.name for f in TAGGED.fields])

    return materialized(spark, table_path(root, "plant_events"), "tagged-feed", TAGGED, build)


EVENTS_DATED = T.StructType(S.EVENTS.fields + [T.StructField("event_date", T.DateType())])


def event_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored event table as the file-by-file ingest of the landed feed leaves it.

    Besides the 15 event columns it carries ``event_date``, the date of
    ``event_ts`` and a partition column, which reports use to skip dates.

    It is computed once per session and landed feed, written as a Parquet table
    under the checkpoint folder, and read back by every later query, the way
    reports read the table the ingest maintains.
    """
    def build() -> DataFrame:
        valid = validation.valid_rows(tagged_feed(spark, root))
        return validation.event_columns(validation.dedup_file_by_file(valid))

    # Laid out by event kind and event date, as the stored table is: most reports
    # read one kind, and time-bounded ones read a few dates.
    def build_dated() -> DataFrame:
        return build().withColumn("event_date", F.to_date("event_ts"))

    return materialized(
        spark, table_path(root, "plant_events"), "event-table", EVENTS_DATED, build_dated, ["source", "event_date"]
    )


def signal_table(spark: SparkSession, root: str) -> DataFrame:
    return rollup.signals(event_table(spark, root))


def edge_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored graph after a graph refresh: stored edges replaced or extended by rebuilt ones.

    Kept once per session like the event table.
    """
    def build() -> DataFrame:
        rebuilt = graph.build_edges(event_table(spark, root))
        stored = readers.read_edges(spark, root).select(*graph.EDGE_FIELDS)
        return replace_by_key(stored, rebuilt, S.EDGE_KEY)

    sources = [table_path(root, "plant_events"), table_path(root, "plant_edges")]
    schema = T.StructType([f for f in S.EDGES.fields if f.name != "created_at"])
    return materialized(spark, sources, "edge-table", schema, build)


# --- validation and ingest ----------------------------------------------


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Both clocks of every landed row parsed leniently; no row dropped."""
    return landed(spark, root).select(
        "feed_file",
        "line_no",
        lenient_timestamp(blank_to_null("event_ts")).alias("event_ts"),
        lenient_timestamp(blank_to_null("ingestion_ts")).alias("ingestion_ts"),
    )


def tag_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row with the concatenated reasons of the rules it fails."""
    return tagged_feed(spark, root).select("feed_file", "line_no", "event_id", "reason")


def valid_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that pass validation, typed, before deduplication."""
    return validation.valid_rows(tagged_feed(spark, root)).select("feed_file", "line_no", *S.EVENT_KEYS)


def dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """The whole feed as one load: latest valid arrival per event id."""
    valid = validation.valid_rows(tagged_feed(spark, root))
    return validation.event_columns(validation.dedup_single_load(valid))


def ingest_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters of the ingest: every failing row with its reasons."""
    return validation.dead_letters(tagged_feed(spark, root))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: input, valid-after-dedup, dead and duplicate row counts."""
    return jobs.ingest_summary(tagged_feed(spark, root))


def dead_letter_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Failures per validation rule and landing day, with the day's row count."""
    typed = tagged_feed(spark, root).withColumn(
        "landing_day", F.regexp_extract("feed_file", r"dt=([^/]*)", 1)
    )
    return validation.rule_failures(typed, ["landing_day"]).withColumnRenamed("rows_in_group", "rows_in_day").select(
        "landing_day", "rule", "failures", "rows_in_day"
    )


def ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest over every landed file and return the stored event table."""
    wh = Warehouse(spark, fresh_dir(spark, "ingest"))
    jobs.ingest_files(wh, landed(spark, root))
    return wh.events.read()


def partitioned_event_store(spark: SparkSession, root: str) -> DataFrame:
    """The event table read back with its ``event_date`` partition column.

    Files are loaded in batches, so events resent in a later batch with another
    date move between partitions through the upsert.
    """
    wh = Warehouse(spark, fresh_dir(spark, "events"))
    jobs.ingest_files(wh, landed(spark, root), files_per_batch=_half_of_files(spark, root))
    return wh.events.read(with_partition=True).select("event_date", *wh.events.columns)


def ingest_resume(spark: SparkSession, root: str) -> DataFrame:
    """Stop the batched ingest part way, start it again, and return the stored event table."""
    wh = Warehouse(spark, fresh_dir(spark, "resume"))
    feed = landed(spark, root)
    per_batch = _half_of_files(spark, root, parts=4)
    jobs.ingest_files(wh, feed, files_per_batch=per_batch, max_batches=2)
    jobs.ingest_files(wh, feed, files_per_batch=per_batch)
    return wh.events.read()


def _half_of_files(spark: SparkSession, root: str, parts: int = 2) -> int:
    n = landed(spark, root).select(F.count_distinct("feed_file")).first()[0]
    return max(1, -(-n // parts))


def jsonl_scan(spark: SparkSession, root: str) -> DataFrame:
    """Raw JSON lines parsed with the fixed all-text schema, bad lines kept as text."""
    return readers.scan_jsonl_lines(readers.read_feed_lines(spark, root))


def jsonl_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Whole ingest of the raw JSON lines as one load, upserted into a fresh event table."""
    wh = Warehouse(spark, fresh_dir(spark, "jsonl"))
    jobs.ingest_single_load(wh, exported_lines(spark, root))
    return wh.events.read()


def exported_lines(spark: SparkSession, root: str) -> DataFrame:
    """The gateways' raw JSON exports, shaped like the landed feed."""
    return readers.scan_jsonl_lines(readers.read_feed_lines(spark, root)).drop("corrupt_record")


# --- corrections of what is stored -------------------------------------------


def _loaded(spark: SparkSession, root: str, label: str, refreshed: bool = True) -> Warehouse:
    """A fresh warehouse with all landed files; `refreshed` adds a full rollup and the graph."""
    wh = Warehouse(spark, fresh_dir(spark, label))
    if refreshed:
        jobs.seed(wh, readers.read_rollup(spark, root), readers.read_edges(spark, root))
    jobs.ingest_files(wh, landed(spark, root))
    if refreshed:
        jobs.refresh_hourly(wh, wh.events.read(), None)
        jobs.follow_events(wh)
    return wh


def dead_letter_replay(spark: SparkSession, root: str) -> DataFrame:
    """What loosened spellings of source and value recover from the dead letters, per rule."""
    respelt = {
        "source": F.replace(F.lower(F.trim("source")), F.lit("-"), F.lit("_")),
        "value": F.replace("value", F.lit(","), F.lit(".")),
    }
    return corrections.replay_dead_letters(_loaded(spark, root, "replay", refreshed=False), respelt)


def history_import(spark: SparkSession, root: str) -> DataFrame:
    """The hourly rollup after the gateways' raw exports were imported behind the landed feed."""
    wh = _loaded(spark, root, "history")
    corrections.import_history(wh, exported_lines(spark, root))
    return wh.rollup.read()


def gateway_withdrawal(spark: SparkSession, root: str, gateway: str = "gw-001-b") -> DataFrame:
    """The events that change when everything that a gateway landed is taken back."""
    withdrawn = F.col("feed_file").endswith(f"/{gateway}.jsonl")
    return corrections.withdraw_files(_loaded(spark, root, "withdrawal"), withdrawn, readers.read_rollup(spark, root), readers.read_edges(spark, root))


# --- history and upkeep of what is stored -------------------------------------


def event_history(spark: SparkSession, root: str) -> DataFrame:
    """Every row that was ever stored for an event, and from which load until which."""
    return history.event_history(_loaded(spark, root, "event-history", refreshed=False))


# --- hourly rollup -------------------------------------------------------


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return rollup.high_water_mark(signal_table(spark, root))


def dirty_buckets(spark: SparkSession, root: str) -> DataFrame:
    return rollup.dirty_buckets(signal_table(spark, root))


def dirty_samples(spark: SparkSession, root: str) -> DataFrame:
    return rollup.dirty_samples(signal_table(spark, root)).select(
        "event_id", "machine_id", "metric", "hour_start", "event_ts", "ingestion_ts", "value"
    )


def hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollup.hourly_rollup(signal_table(spark, root))


def unit_normalized_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rollup with readings converted to one unit per metric before averaging."""
    return rollup.unit_normalized_rollup(signal_table(spark, root), spark.read.parquet(table_path(root, "unit_conversions")))


def _refreshed_rollup(spark: SparkSession, root: str, lookback: dt.timedelta | None) -> DataFrame:
    wh = Warehouse(spark, fresh_dir(spark, "rollup"))
    jobs.seed(wh, stored_rollup=readers.read_rollup(spark, root))
    jobs.refresh_hourly(wh, event_table(spark, root), lookback)
    return wh.rollup.read()


def hourly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Incremental refresh of the stored rollup with the two-hour look-back."""
    return _refreshed_rollup(spark, root, rollup.DEFAULT_LOOKBACK)


def hourly_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Full build of every bucket, upserted into the stored rollup."""
    return _refreshed_rollup(spark, root, None)


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Day-level rollup combined exactly from the backfilled hourly rollup."""
    stored = readers.read_rollup(spark, root).drop("created_at")
    full = replace_by_key(stored, rollup.hourly_rollup(signal_table(spark, root)), S.ROLLUP_KEY)
    return rollup.daily_rollup(full)


def rollup_drift(spark: SparkSession, root: str) -> DataFrame:
    return rollup.rollup_drift(readers.read_rollup(spark, root), rollup.hourly_rollup(signal_table(spark, root)))


def refresh_coverage_gap(spark: SparkSession, root: str) -> DataFrame:
    """Buckets that the incremental refresh leaves different from a full rebuild."""
    sig = signal_table(spark, root)
    stored = readers.read_rollup(spark, root).drop("created_at")
    refreshed = replace_by_key(stored, rollup.refreshed_buckets(sig, rollup.DEFAULT_LOOKBACK), S.ROLLUP_KEY)
    full = replace_by_key(stored, rollup.hourly_rollup(sig), S.ROLLUP_KEY)
    return rollup.coverage_gap(refreshed, full)


# --- graph -----------------------------------------------------------------


def sensor_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.build_edges(event_table(spark, root), ["sensor"])


def line_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.build_edges(event_table(spark, root), ["line"])


def factory_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.build_edges(event_table(spark, root), ["factory"])


def work_order_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.build_edges(event_table(spark, root), ["work_order"])


def context_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.build_edges(event_table(spark, root))


def graph_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the graph from the stored events and upsert it into the stored edges."""
    wh = Warehouse(spark, fresh_dir(spark, "graph"))
    jobs.seed(wh, stored_edges=readers.read_edges(spark, root))
    jobs.refresh_graph(wh, event_table(spark, root))
    return wh.edges.read()


def machine_context(spark: SparkSession, root: str, machine_id: str = CONTEXT_MACHINE) -> DataFrame:
    return graph.machine_context(edge_table(spark, root), event_table(spark, root), machine_id)


def graph_as_of(spark: SparkSession, root: str, as_of: str = GRAPH_AS_OF) -> DataFrame:
    return graph.graph_as_of(edge_table(spark, root), ts_literal(as_of))


def machine_moves(spark: SparkSession, root: str) -> DataFrame:
    return graph.machine_moves(edge_table(spark, root))


def line_neighbors(spark: SparkSession, root: str) -> DataFrame:
    return graph.line_neighbors(edge_table(spark, root))


def sensor_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return graph.sensor_conflicts(edge_table(spark, root))


def factory_inventory(spark: SparkSession, root: str) -> DataFrame:
    return graph.factory_inventory(edge_table(spark, root))


def plant_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.connected_components(edge_table(spark, root))


def backlog_by_line(spark: SparkSession, root: str) -> DataFrame:
    return analytics.backlog_by_line(event_table(spark, root), edge_table(spark, root))


# --- reports over the event table ----------------------------------------


def top_machines(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return analytics.top_machines(event_table(spark, root), ts_literal(as_of))


def work_order_backlog(spark: SparkSession, root: str) -> DataFrame:
    return analytics.work_order_backlog(event_table(spark, root))


def silent_machines(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return analytics.silent_machines(event_table(spark, root), ts_literal(as_of))


def work_order_status(spark: SparkSession, root: str) -> DataFrame:
    return analytics.work_order_status(event_table(spark, root))


def repair_times(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repair_times(event_table(spark, root))


def repair_effect(spark: SparkSession, root: str) -> DataFrame:
    """Each closed work order with its machine's vibration before and after."""
    return analytics.repair_effect(event_table(spark, root))


def sensor_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's level beside its peers' on the same machine and metric."""
    return analytics.sensor_disagreement(event_table(spark, root))


MACHINE_TIMELINE = """
SELECT hour_start AS ts, 'hour' AS kind, metric AS subject, CAST(NULL AS STRING) AS detail, avg_value AS value
FROM {hours}
WHERE machine_id = :machine_id AND hour_start >= CAST(:since AS TIMESTAMP_NTZ) AND hour_start < CAST(:until AS TIMESTAMP_NTZ)
UNION ALL
SELECT event_ts, 'work_order', work_order_id, status, NULL
FROM {events}
WHERE source = 'cmms_work_order' AND machine_id = :machine_id
  AND event_ts >= CAST(:since AS TIMESTAMP_NTZ) AND event_ts < CAST(:until AS TIMESTAMP_NTZ)
UNION ALL
SELECT valid_from, 'edge', IF(source_node_id = 'machine:' || :machine_id, target_node_id, source_node_id), relationship, NULL
FROM {edges}
WHERE 'machine:' || :machine_id IN (source_node_id, target_node_id)
  AND valid_from >= CAST(:since AS TIMESTAMP_NTZ) AND valid_from < CAST(:until AS TIMESTAMP_NTZ)
"""


def machine_timeline(
    spark: SparkSession,
    root: str,
    machine_id: str = CONTEXT_MACHINE,
    since: str = "2026-03-09 00:00:00",
    until: str = "2026-03-10 00:00:00",
) -> DataFrame:
    """Hourly means, work orders and new edges of one machine in a time range."""
    stored = readers.read_rollup(spark, root).drop("created_at")
    hours = replace_by_key(stored, rollup.hourly_rollup(signal_table(spark, root)), S.ROLLUP_KEY)
    args = {"machine_id": machine_id, "since": since, "until": until}
    return spark.sql(MACHINE_TIMELINE, args, hours=hours, events=event_table(spark, root), edges=edge_table(spark, root))


def event_count_cube(spark: SparkSession, root: str) -> DataFrame:
    return analytics.event_count_cube(event_table(spark, root))


def daily_top_talkers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_top_talkers(event_table(spark, root))


def clock_skew_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.clock_skew_report(event_table(spark, root))


def ingestion_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ingestion_lag_stats(event_table(spark, root))


def unit_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.unit_conflicts(event_table(spark, root))


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.zscore_outliers(event_table(spark, root))


def stale_sensors(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return analytics.stale_sensors(event_table(spark, root), ts_literal(as_of))


def machine_registry(spark: SparkSession, root: str) -> DataFrame:
    return analytics.machine_registry(event_table(spark, root))


def retention_purge(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, days: int = 7) -> DataFrame:
    """Ingest, then drop every event dated before ``as_of - days``; rollup and graph untouched."""
    wh = Warehouse(spark, fresh_dir(spark, "retention"))
    jobs.ingest_files(wh, landed(spark, root))
    purge_events(wh, dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days))
    return wh.events.read()


def hourly_metric_pivot(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_metric_pivot(event_table(spark, root))


def vibration_temperature_correlation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.vibration_temperature_correlation(analytics.hourly_metric_pivot(event_table(spark, root)))


def vibration_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.vibration_trend(analytics.hourly_metric_pivot(event_table(spark, root)), TREND_ORIGIN)


# --- placement and time series ---------------------------------------------


def signals_with_placement(spark: SparkSession, root: str) -> DataFrame:
    events = event_table(spark, root)
    placed = place_signals(rollup.signals(events), events)
    return placed.select("event_id", "machine_id", "event_ts", "metric", "value", "line_id", "factory_id")


def factory_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    events = event_table(spark, root)
    placed = place_signals(rollup.signals(events), events).filter(F.col("factory_id").isNotNull())
    return (
        placed.withColumn("hour_start", hour_of("event_ts"))
        .groupBy("factory_id", "metric", "hour_start")
        .agg(
            F.count_distinct("machine_id").alias("machines"),
            F.count(F.lit(1)).alias("samples"),
            F.avg("value").alias("avg_value"),
            F.max("value").alias("max_value"),
        )
    )


def activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    sig = signal_table(spark, root).select("machine_id", "event_ts", "metric")
    tagged = sequences.sessions(sig, ["machine_id"], "event_ts", dt.timedelta(minutes=30))
    return tagged.groupBy("machine_id", "session_start").agg(
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("signals"),
        F.count_distinct("metric").alias("metrics"),
    )


def silence_episodes(spark: SparkSession, root: str) -> DataFrame:
    sig = signal_table(spark, root).select("machine_id", "event_ts")
    gaps = sequences.gaps_between(sig, ["machine_id"], "event_ts", dt.timedelta(hours=1))
    return gaps.select(
        "machine_id",
        F.col("gap_from").alias("silent_from"),
        F.col("gap_to").alias("resumed_at"),
        (F.col("gap_seconds") / F.lit(60.0)).alias("silent_minutes"),
    )


def silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts of an hourly check for silent machines, as the data landed by then gave them."""
    return alerts.silence_alerts(tagged_feed(spark, root))


def signal_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing hours between a machine metric's first and last bucket."""
    hours = rollup.hourly_rollup(signal_table(spark, root)).select("machine_id", "metric", "hour_start")
    gaps = sequences.gaps_between(hours, ["machine_id", "metric"], "hour_start", dt.timedelta(hours=1), unit="day")
    return gaps.select(
        "machine_id",
        "metric",
        (F.col("gap_from") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.round(F.col("gap_seconds") / F.lit(3600.0)).cast("bigint") - 1).alias("missing_hours"),
    )


def sliding_vibration_windows(spark: SparkSession, root: str) -> DataFrame:
    vib = signal_table(spark, root).filter(F.col("metric") == "vibration")
    w = F.window("event_ts", "1 hour", "15 minutes")
    return (
        vib.groupBy("machine_id", w.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg("value").alias("avg_vibration"),
            F.max("value").alias("max_vibration"),
        )
        .select(
            "machine_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "samples",
            "avg_vibration",
            "max_vibration",
        )
    )


def rolling_24h_vibration(spark: SparkSession, root: str) -> DataFrame:
    vib = signal_table(spark, root).filter(F.col("metric") == "vibration").select(
        "event_id", "machine_id", "event_ts", "value"
    )
    stats = sequences.trailing_window_stats(
        vib, ["machine_id"], "event_ts", "value", dt.timedelta(hours=24), include_current=True
    )
    return stats.select(
        "event_id",
        "machine_id",
        "event_ts",
        "value",
        F.col("window_avg").alias("trailing_avg"),
        F.col("window_count").alias("trailing_count"),
    )


def vibration_before_work_orders(spark: SparkSession, root: str) -> DataFrame:
    events = event_table(spark, root)
    openings = analytics.open_high_orders(events).select(
        "event_id", "work_order_id", "machine_id", "event_ts", F.lit(None).cast("double").alias("value"),
        F.lit(False).alias("_is_signal"),
    )
    vib = (
        rollup.signals(events)
        .filter(F.col("metric") == "vibration")
        .select(
            "event_id", F.lit(None).cast("string").alias("work_order_id"), "machine_id", "event_ts", "value",
            F.lit(True).alias("_is_signal"),
        )
    )
    stats = sequences.trailing_window_stats(
        openings.unionByName(vib),
        ["machine_id"],
        "event_ts",
        "value",
        dt.timedelta(hours=24),
        include_current=False,
        is_member=F.col("_is_signal"),
    )
    return stats.filter(~F.col("_is_signal")).select(
        "event_id",
        "work_order_id",
        "machine_id",
        "event_ts",
        F.col("window_count").alias("samples"),
        F.col("window_avg").alias("avg_vibration"),
        F.col("window_max").alias("max_vibration"),
    )


# --- data quality ------------------------------------------------------------


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Key and not-null audit of the stored rollup and edge tables."""
    rollup_report = quality.constraint_report(readers.read_rollup(spark, root), "signal_hourly", S.ROLLUP_KEY, S.ROLLUP_REQUIRED)
    edge_report = quality.constraint_report(readers.read_edges(spark, root), "plant_edges", S.EDGE_KEY, S.EDGES_REQUIRED)
    return rollup_report.unionByName(edge_report)


def event_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the typed feed before validation and of the event table as stored."""
    states = {"unvalidated": tagged_feed(spark, root), "stored": event_table(spark, root)}
    reports = [
        quality.constraint_report(rows, state, ["event_id"], S.EVENTS_REQUIRED, {"source": S.SUPPORTED_SOURCES})
        for state, rows in states.items()
    ]
    return reports[0].unionByName(reports[1]).withColumnRenamed("table_name", "state")


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Event ids sent more than once: copies, distinct copies, files and valid copies."""
    feed = landed(spark, root)
    raw = feed.select("*", *[F.col(k).alias(f"raw_{k}") for k in S.EVENT_KEYS])
    return quality.duplicate_report(validation.tag_feed(raw), S.EVENT_KEYS)


def event_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Event ids whose valid copies disagree, and the value the ingest keeps."""
    valid = validation.valid_rows(tagged_feed(spark, root))
    return quality.event_corrections(valid, event_table(spark, root))


def schema_drift_keys(spark: SparkSession, root: str) -> DataFrame:
    """Top-level JSON keys of the raw lines that the event schema does not know."""
    return quality.unknown_keys(readers.read_feed_lines(spark, root))


# --- approximate aggregates ----------------------------------------------------


def approx_active_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sensors and exact signals per placed factory and day."""
    events = event_table(spark, root)
    sig = rollup.signals(events).filter(F.col("sensor_id").isNotNull())
    placed = place_signals(sig, events).filter(F.col("factory_id").isNotNull())
    per_day = sketches.approx_distinct_per_group(
        placed.withColumn("day", F.to_date("event_ts")), ["factory_id", "day"], "sensor_id"
    )
    return per_day.select("factory_id", "day", F.col("distinct").alias("sensors"), F.col("rows").alias("signals"))


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile reading per machine and metric."""
    q = sketches.approx_quantiles(signal_table(spark, root), ["machine_id", "metric"], "value", [0.5, 0.95, 0.99])
    return q.select(
        "machine_id", "metric", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def approx_heavy_machines(spark: SparkSession, root: str) -> DataFrame:
    """Machines sending at least one percent of all signals, from bounded-memory summaries."""
    hh = sketches.heavy_hitters(signal_table(spark, root), "machine_id", 0.01)
    return hh.select("machine_id", F.col("est_count").alias("est_signals"))


# --- full run ------------------------------------------------------------------


# --- learned views ---------------------------------------------------------------


# --- operations -------------------------------------------------------------------


def gateway_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per gateway and landing day: rows, rejects, repeated valid rows and arrival lag."""
    return analytics.gateway_quality(tagged_feed(spark, root))


def machine_health(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """One operational row per machine: placement, last signal, recent vibration, urgent backlog."""
    return analytics.machine_health(event_table(spark, root), ts_literal(as_of))


def line_edge_validity(spark: SparkSession, root: str) -> DataFrame:
    """Machine-to-line edges with the time a later line edge of the same machine superseded them."""
    return graph.line_validity(edge_table(spark, root))


def sensor_reassignments(spark: SparkSession, root: str) -> DataFrame:
    """Sensors seen on more than one machine, with each machine's first and last reading."""
    return analytics.sensor_reassignments(event_table(spark, root))
