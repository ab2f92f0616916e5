"""Joins that stay balanced when one key has most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_statistics(rows: DataFrame, statistics: DataFrame, keys: list[str], parts: int = 64) -> DataFrame:
    """Inner join of rows with the one row of statistics that their key has.

    Each key's rows are spread over ``parts`` by a hash of the whole row, and its
    statistics are repeated for each part, so a hot key is joined by many tasks.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int")
    repeated = statistics.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_part", part).join(repeated, [*keys, "_part"]).drop("_part")
