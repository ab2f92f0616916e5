"""Approximate aggregates with bounded memory per group.

Distinct counts use HyperLogLog++ and quantiles use Spark's percentile sketch;
both are mergeable partial aggregates, so a hot group is summarised on every map
task before the shuffle. Heavy hitters use Misra-Gries summaries built per task
over Arrow batches and merged by key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct_per_group(df: DataFrame, keys: list[str], col: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``col`` (HyperLogLog++, relative error ``rsd``) and exact rows per group."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(col, rsd).alias("distinct"), F.count(F.lit(1)).alias("rows")
    )


def approx_quantiles(
    df: DataFrame, keys: list[str], col: str, probs: list[float], accuracy: int = 1000
) -> DataFrame:
    """Per group: exact row count ``n`` and approximate quantiles of ``col``.

    With ``accuracy = A`` each reported value has a rank within ``n / A`` of the
    requested one, and every reported value is a value of the group.
    """
    q = F.percentile_approx(col, probs, accuracy)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))


_SUMMARY = T.StructType([T.StructField("item", T.StringType()), T.StructField("count", T.LongType())])


def _misra_gries(k: int):
    """A per-task Misra-Gries summary with at most ``k`` counters over a column of items."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["item"].value_counts(dropna=True)
            counters = counters.add(counts, fill_value=0)
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from every counter and keep the
                # positive ones: each item's undercount grows by at most that amount,
                # and those amounts sum to at most rows / (k + 1).
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame({"item": counters.index.astype(str), "count": counters.values.astype("int64")})

    return summarise


def heavy_hitters(df: DataFrame, col: str, share: float, counters: int | None = None) -> DataFrame:
    """Items holding at least ``share`` of all rows, with counts that may fall short.

    Each task keeps at most ``counters`` counters (default ``ceil(2 / share) * 10``),
    so memory is bounded whatever the number of distinct items. The summaries of
    all tasks are summed per item; an item's estimate is below its true count by
    at most ``rows / (counters + 1)``. Items whose estimate reaches ``share``
    minus that bound are reported, so none at or above ``share`` is missed.
    """
    k = counters or int(-(-2 // share)) * 10
    items = df.select(F.col(col).cast("string").alias("item")).filter(F.col("item").isNotNull())
    total = items.agg(F.count(F.lit(1))).scalar()
    summaries = items.mapInPandas(_misra_gries(k), _SUMMARY)
    merged = summaries.groupBy("item").agg(F.sum("count").alias("est"))
    slack = total / F.lit(k + 1)
    return merged.filter(F.col("est") >= total * F.lit(share) - slack).select(
        F.col("item").alias(col), F.col("est").cast("bigint").alias("est_count")
    )
