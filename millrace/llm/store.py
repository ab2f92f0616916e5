"""Intermediate results written once to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.session import fresh_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows of `df`, computed once and read back from a new Parquet table.

    The table lies under spark.checkpoint.dir, so it outlives lost executors and ends the
    lineage of everything that reads it. Spark deletes the shuffle files of finished steps when
    its driver collects garbage; it is asked to here, so that the disks hold one step's files.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)
