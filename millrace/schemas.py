"""Schemas of the landed feed and the stored tables.

Every landed field arrives as text; typing happens in the validation step so a
bad value reaches the validator instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 keys of one event, in the order the stored event table keeps them.
EVENT_KEYS = [
    "event_id",
    "source",
    "machine_id",
    "sensor_id",
    "event_ts",
    "ingestion_ts",
    "metric",
    "value",
    "unit",
    "factory_id",
    "line_id",
    "work_order_id",
    "status",
    "machine_type",
    "priority",
]

TIMESTAMP_KEYS = ("event_ts", "ingestion_ts")

# The three event kinds the pipeline accepts.
SIGNAL = "machine_signal"
METADATA = "machine_metadata"
WORK_ORDER = "cmms_work_order"
SUPPORTED_SOURCES = (SIGNAL, METADATA, WORK_ORDER)

# Landed feed: one row per landed JSONL line, split into keys, all as text.
LANDED_FEED = T.StructType(
    [T.StructField(k, T.StringType()) for k in EVENT_KEYS]
    + [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

# Raw export lines, not yet parsed.
FEED_LINES = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

# The JSON object of one line: every key read as text.
EVENT_JSON = T.StructType([T.StructField(k, T.StringType()) for k in EVENT_KEYS])


def _typed_field(name: str) -> T.StructField:
    if name in TIMESTAMP_KEYS:
        return T.StructField(name, T.TimestampNTZType())
    if name == "value":
        return T.StructField(name, T.DoubleType())
    return T.StructField(name, T.StringType())


# Stored event table: the 15 keys typed.
EVENTS = T.StructType([_typed_field(k) for k in EVENT_KEYS])
EVENTS_STORED = T.StructType(EVENTS.fields + [T.StructField("created_at", T.TimestampNTZType())])

DEAD_LETTERS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

ROLLUP_KEY = ["machine_id", "metric", "hour_start"]
ROLLUP = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("sample_count", T.LongType()),
        T.StructField("avg_value", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("last_event_ts", T.TimestampNTZType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
ROLLUP_COLUMNS = [f.name for f in ROLLUP.fields]

EDGE_KEY = ["edge_id"]
EDGES = T.StructType(
    [
        T.StructField("edge_id", T.StringType()),
        T.StructField("source_node_id", T.StringType()),
        T.StructField("source_node_type", T.StringType()),
        T.StructField("relationship", T.StringType()),
        T.StructField("target_node_id", T.StringType()),
        T.StructField("target_node_type", T.StringType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
EDGE_COLUMNS = [f.name for f in EDGES.fields]

# Required (NOT NULL) columns of the stored tables, used by the constraint audit.
EVENTS_REQUIRED = ["event_id", "source", "machine_id", "event_ts", "ingestion_ts"]
ROLLUP_REQUIRED = ["machine_id", "metric", "hour_start", "sample_count"]
EDGES_REQUIRED = [
    "edge_id",
    "source_node_id",
    "source_node_type",
    "relationship",
    "target_node_id",
    "target_node_type",
    "valid_from",
]
