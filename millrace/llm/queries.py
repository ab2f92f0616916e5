"""The corpus operators with production settings, over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    benchmarks, byte_repeats, licenses, mixing, near_duplicates, neighbors, personal_data, quality, repeats, shards, urls, vector_codes, whitening,
)
from millrace.llm.license_texts import LICENSE_TEXTS

#: Domains of the numbered sources: the first ten are web crawls, the next six books.
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.3, "forums": 0.2, "web/en": 3.0, "books/en": 2.0, "forums/en": 2.0}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_domain() -> Column:
    number = F.regexp_extract(F.coalesce("source", F.lit("")), "([0-9]{1,9})$", 1)
    number = F.when(number != "", number.cast("int"))
    return F.when(number < 10, "web").when(number < 16, "books").otherwise("forums")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is in a mix of the corpus's size with weighted domains."""
    return mixing.mix_copies(table(spark, root, "documents"), source_domain(), DOMAIN_WEIGHTS)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The learned quality of every document."""
    return quality.score_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def shard_layout(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and place in it."""
    return shards.shard_layout(table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.find_personal_data(table(spark, root, "documents"))


#: Sites that are always in or out, whatever their names say.
URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the crawl may use each page, by its url."""
    return urls.judge_urls(table(spark, root, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products with every fiftieth vector."""
    return neighbors.nearest_by_product(neighbors.quantize(table(spark, root, "embeddings")))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.find_licenses(table(spark, root, "documents"), LICENSE_TEXTS)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items in every document."""
    return benchmarks.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), words=3, percent=90)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses without passages of twenty words that stand earlier."""
    return repeats.repeated_words(table(spark, root, "documents"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses without strings of 400 bytes that occur anywhere else."""
    return byte_repeats.repeated_bytes(table(spark, root, "documents"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight codes of sixteen learned entries each."""
    return vector_codes.compress(table(spark, root, "embeddings"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whitening.whiten(table(spark, root, "embeddings"))
