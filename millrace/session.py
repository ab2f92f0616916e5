"""Session settings and the shared working folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. That setting is read from the
session; only a local session without it gets a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for a batch job: adaptive execution re-plans joins and partition
# counts at run time and splits skewed shuffle partitions.
BATCH_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "millrace", **conf: str) -> SparkSession:
    """A session with the batch settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BATCH_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh folder, which is then set as its checkpoint folder; a cluster
    session without it is an error, since a machine-local folder would not be
    shared by the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="millrace-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's tables."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def settled(df: DataFrame, label: str) -> DataFrame:
    """Rows computed once, written under the checkpoint folder and read back.

    For rows that a job reads several times. Unlike a cached frame they take no memory, each
    reader takes only its columns, and the number of tasks follows the size.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_MATERIALIZED: dict[tuple, str] = {}


def _signature(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.getFileStatus(jpath)
    # Of a folder, all files below it count, so one landing in a subfolder is noticed.
    below = fs.getContentSummary(jpath)
    return (below.getLength(), below.getFileCount(), st.getModificationTime())


def materialized(
    spark: SparkSession, sources: str | list[str], label: str, schema, build, partition_by: list[str] | None = None
) -> DataFrame:
    """A derived table written once per session and set of inputs, then read back.

    ``build`` returns the DataFrame to write; ``sources`` are the inputs it
    derives from, whose sizes and modification times are part of the key, so a
    changed input is derived again. The copy lives under the checkpoint folder,
    which is shared by the cluster, and cuts the lineage of every query that
    reads it. ``partition_by`` lays it out so filters on those columns prune files.
    """
    paths = [sources] if isinstance(sources, str) else list(sources)
    key = (spark.sparkContext.applicationId, label, tuple(paths), tuple(_signature(spark, p) for p in paths))
    path = _MATERIALIZED.get(key)
    if path is None:
        path = fresh_dir(spark, label)
        df = build()
        if partition_by:
            # Adaptive execution packs each partition value's rows into few files.
            df = df.hint("rebalance", *partition_by)
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        _MATERIALIZED[key] = path
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
