"""Embeddings as rows that later steps can rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, *others: str) -> DataFrame:
    """vec_id, `others` and `v` in doubles, without null or empty vectors and those with null or
    non-finite components. Shorter vectors than the longest end in zeros."""
    v = F.transform("embedding", lambda x: x.cast("double"))
    fine = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = vectors.filter((F.size("embedding") > 0) & fine).select(F.col("vec_id").cast("long"), *others, v.alias("v"))
    width = kept.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0]
    return kept.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v"))))
