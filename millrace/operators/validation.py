"""Validation, quarantine and latest-wins deduplication of landed events.

A landed row is typed (text to timestamps and doubles, '' to null), tagged with
the concatenated texts of every rule it fails, and split: failing rows become
dead letters with their reasons, passing rows are deduplicated per event id.
Validation runs before deduplication, so an invalid newer copy never displaces a
valid one. All of it is a single narrow projection plus one shuffle on
``event_id`` for the dedup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace import schemas as S
from millrace.functions import blank_to_null, finite_double, lenient_timestamp


@dataclass(frozen=True)
class Rule:
    """One validation rule: a short name, the text it adds to ``reason``, and its failure test."""

    name: str
    text: str
    fails: Column


def validation_rules() -> list[Rule]:
    c = F.col
    is_signal = c("source") == F.lit(S.SIGNAL)
    # Rule names and the reason texts they add, in the order they are reported.
    return [
        Rule("missing_event_id", "Missing event_id; ", c("event_id").isNull()),
        Rule(
            "invalid_source",
            "Invalid or missing source; ",
            c("source").isNull() | ~c("source").isin(*S.SUPPORTED_SOURCES),
        ),
        Rule("missing_machine_id", "Missing machine_id; ", c("machine_id").isNull()),
        Rule("invalid_event_ts", "Invalid or missing event_ts; ", c("event_ts").isNull()),
        Rule(
            "invalid_ingestion_ts",
            "Invalid or missing ingestion_ts; ",
            c("ingestion_ts").isNull(),
        ),
        Rule(
            "missing_signal_metric_or_value",
            "Missing metric or value for machine_signal; ",
            F.coalesce(is_signal & (c("metric").isNull() | c("value").isNull()), F.lit(False)),
        ),
    ]



def type_events(feed: DataFrame) -> DataFrame:
    """Type the 15 event keys of a landed feed; other columns pass through.

    '' becomes null in every text column, both clocks parse leniently row by row,
    and ``value`` becomes a double only when its text is a finite number.
    """
    typed = []
    for k in S.EVENT_KEYS:
        raw = blank_to_null(k)
        if k in S.TIMESTAMP_KEYS:
            typed.append(lenient_timestamp(raw).alias(k))
        elif k == "value":
            typed.append(finite_double(raw).alias(k))
        else:
            typed.append(raw.alias(k))
    others = [F.col(c) for c in feed.columns if c not in S.EVENT_KEYS]
    return feed.select(*others, *typed)


def reason_column() -> Column:
    """Concatenated texts of every failed rule, in rule order; '' for a clean row."""
    return F.concat(*[F.when(r.fails, F.lit(r.text)).otherwise(F.lit("")) for r in validation_rules()])


def tag_violations(typed: DataFrame) -> DataFrame:
    """Add ``reason`` to typed rows."""
    return typed.withColumn("reason", reason_column())


def tag_feed(feed: DataFrame) -> DataFrame:
    """Type a landed feed and tag every row with its reasons."""
    return tag_violations(type_events(feed))


def valid_rows(tagged: DataFrame) -> DataFrame:
    """Rows that fail no rule, without ``reason``."""
    return tagged.filter(F.col("reason") == F.lit("")).drop("reason")


def dead_letters(tagged: DataFrame) -> DataFrame:
    """Failing rows cut down to ``event_id``, ``machine_id`` and ``reason``."""
    return tagged.filter(F.col("reason") != F.lit("")).select("event_id", "machine_id", "reason")


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One whole row per key: the first by ``order``.

    Rows are counted, not ranked: to limit ranks early Spark sorts whole input tasks before the
    shuffle as well, which writes large ones to disk, though few rows repeat a key.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_place", F.count(F.lit(1)).over(w)).filter("_place = 1").drop("_place")


def dedup_single_load(valid: DataFrame) -> DataFrame:
    """Latest arrival per event id when the whole input is one load.

    Ties go to the least ``feed_file``, then the least ``line_no``.
    """
    return keep_first(
        valid,
        ["event_id"],
        [F.desc("ingestion_ts"), F.asc("feed_file"), F.asc("line_no")],
    )


def dedup_file_by_file(valid: DataFrame) -> DataFrame:
    """Stored row per event id after loading every ``feed_file`` in ascending order.

    Loading files one after another, where each load keeps its latest valid copy
    and replaces the stored row whole, leaves for each event id the winner of the
    greatest file that holds a valid copy of it, even when that copy is older.
    That is one ordering per key, so the whole sequence of loads is a single
    shuffle instead of one job per file.
    """
    return keep_first(
        valid,
        ["event_id"],
        [F.desc("feed_file"), F.desc("ingestion_ts"), F.asc("line_no")],
    )


def versions_by_file(valid: DataFrame) -> DataFrame:
    """The row that each file gives for each event id; `is_last` marks that of the greatest file.

    The marked rows are those of :func:`dedup_file_by_file`. For the others `next_file` is the file
    whose row comes next.
    """
    order = Window.partitionBy("event_id").orderBy(F.desc("feed_file"), F.desc("ingestion_ts"), F.asc("line_no"))
    before = F.struct(F.lag("feed_file").over(order).alias("file"), F.row_number().over(order).alias("place"))
    ranked = valid.withColumn("_before", before).withColumn("is_last", F.col("_before.place") == 1)
    kept = ranked.filter(F.col("is_last") | ~F.col("_before.file").eqNullSafe(F.col("feed_file")))
    return kept.withColumn("next_file", F.col("_before.file")).drop("_before")


def event_columns(df: DataFrame) -> DataFrame:
    """The 15 typed event columns in table order."""
    return df.select(*S.EVENT_KEYS)


def stored_events(feed: DataFrame) -> DataFrame:
    """The typed event table that the file-by-file ingest of ``feed`` leaves behind."""
    return event_columns(dedup_file_by_file(valid_rows(tag_feed(feed))))


def rule_failures(tagged_typed: DataFrame, group: list[Column | str]) -> DataFrame:
    """Failures per rule within each group, plus the group's total rows.

    One row per group and failing rule: ``rule``, ``failures`` and ``rows_in_group``.
    Partial aggregation happens before the shuffle, so a hot group costs one
    row per map task.
    """
    rules = validation_rules()
    counts = [F.count_if(r.fails).alias(r.name) for r in rules]
    per_group = tagged_typed.groupBy(*group).agg(F.count(F.lit(1)).alias("rows_in_group"), *counts)
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(r.name).alias("rule"), F.col(r.name).alias("failures"))
                for r in rules
            ]
        )
    )
    keys = per_group.columns[: len(group)]
    return per_group.select(*keys, "rows_in_group", stacked).filter(F.col("failures") > 0)
