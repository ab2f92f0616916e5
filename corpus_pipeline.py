"""From raw documents to a training corpus, in stages that are written one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import benchmarks, mixing, near_duplicates, quality, shards
from millrace.llm.queries import DOMAIN_WEIGHTS, source_domain, table
from millrace.llm.store import written


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the learned quality score rejects."""
    return quality.keep_good(docs, table(spark, root, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return benchmarks.drop_leaks(docs, table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until the domains have their target weights."""
    return mixing.mix(docs, source_domain(), DOMAIN_WEIGHTS)


def cut_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each document's shard, of 16 with near equal bytes."""
    return shards.add_shard(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before has written."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
