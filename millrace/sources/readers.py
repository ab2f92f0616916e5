"""Scans with explicit schemas: no inference pass, and column pruning reaches Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import schemas as S
from millrace.functions import json_object


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def balanced(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A landed table written as a few large row groups scans in a few tasks, and
    the per-row parsing after it would run in those tasks alone. Such a scan is
    spread round-robin over the default parallelism; a scan that already has
    enough splits is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_landed_feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed event feed: every field as text plus ``feed_file`` and ``line_no``."""
    return balanced(_read(spark, table_path(root, "plant_events"), S.LANDED_FEED))


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw JSON export lines, one row per line."""
    return balanced(_read(spark, table_path(root, "feed_lines"), S.FEED_LINES))


def read_rollup(spark: SparkSession, root: str, name: str = "signal_hourly") -> DataFrame:
    """A stored hourly rollup table."""
    return _read(spark, table_path(root, name), S.ROLLUP)


def read_edges(spark: SparkSession, root: str, name: str = "plant_edges") -> DataFrame:
    """A stored context-graph edge table."""
    return _read(spark, table_path(root, name), S.EDGES)


def scan_jsonl_lines(lines: DataFrame, body: str = "body") -> DataFrame:
    """Parse one JSON object per row with a fixed all-text schema.

    Each of the 15 event keys takes its value as text (strings unescaped, numbers
    in their JSON spelling), unknown keys are ignored, and a line that is empty,
    truncated or not an object keeps its raw text in ``corrupt_record`` with all
    keys null, as does one with anything behind its object. The parse is a per-row JVM
    expression, so it runs inside the scan stage with no inference pass.
    """
    parsed = json_object(body, S.EVENT_JSON)
    others = [c for c in lines.columns if c != body]
    return lines.select(*others, *[parsed[k].alias(k) for k in S.EVENT_KEYS], F.when(parsed.isNull(), F.col(body)).alias("corrupt_record"))


def read_jsonl_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSONL files with the fixed event schema and keep bad lines' raw text.

    Used for landed files on disk; ``feed_file`` is taken from the file name.
    """
    lines = spark.read.text(path).select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("feed_file"))
    return scan_jsonl_lines(lines)
