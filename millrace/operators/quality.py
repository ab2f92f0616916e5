"""Data-quality audits: table constraints, resent events, corrections and unknown keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import schemas as S
from millrace.functions import json_object


class ConstraintViolation(ValueError):
    """Raised before a write when a table breaks its declared constraints."""


def constraint_report(
    table: DataFrame,
    table_name: str,
    key: list[str],
    required: list[str],
    domains: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """One row per constraint of a table: violations and ``ok``.

    ``primary_key`` counts rows whose key has a null part or occurs on more than
    one row; ``not_null:<column>`` counts rows where the column is null;
    ``check:<column>`` counts values outside the column's domain, nulls aside. The
    key check is a grouped count with partial aggregation; the others share one
    aggregate.
    """
    checks = {f"not_null:{c}": F.col(c).isNull() for c in required}
    checks |= {f"check:{c}": ~F.col(c).isin(*allowed) for c, allowed in (domains or {}).items()}
    null_part = None
    for k in key:
        c = F.col(k).isNull()
        null_part = c if null_part is None else null_part | c
    dup_rows = (
        table.filter(~null_part)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)))
        .scalar()
    )
    counts = table.agg(
        F.count_if(null_part).alias("null_key"),
        *[F.count_if(broken).alias(name) for name, broken in checks.items()],
    )
    stacked = F.inline(
        F.array(
            F.struct(
                F.lit("primary_key").alias("constraint_name"),
                (F.col("null_key") + dup_rows).cast("bigint").alias("violations"),
            ),
            *[
                F.struct(F.lit(name).alias("constraint_name"), F.col(name).cast("bigint").alias("violations"))
                for name in checks
            ],
        )
    )
    return counts.select(F.lit(table_name).alias("table_name"), stacked).withColumn(
        "ok", F.col("violations") == 0
    )


def assert_constraints(report: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` when any constraint of a report is broken."""
    broken = report.filter(~F.col("ok")).select("table_name", "constraint_name", "violations").collect()
    if broken:
        detail = ", ".join(f"{r.table_name}.{r.constraint_name}={r.violations}" for r in broken)
        raise ConstraintViolation(f"constraints broken: {detail}")


def duplicate_report(tagged: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Per event id sent more than once: rows, distinct raw rows, files and valid rows.

    ``tagged`` holds the raw text columns (prefixed ``raw_``) beside the typed
    ones and ``reason``. Event ids are compared as sent; null and '' are left out.
    """
    raw = F.struct(*[F.col(f"raw_{c}") for c in raw_columns])
    return (
        tagged.filter(F.col("raw_event_id").isNotNull() & (F.col("raw_event_id") != ""))
        .groupBy(F.col("raw_event_id").alias("event_id"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(raw).alias("distinct_rows"),
            F.count_distinct("feed_file").alias("files"),
            F.count_if(F.col("reason") == "").alias("valid_rows"),
        )
        .filter(F.col("rows") > 1)
    )


def event_corrections(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """Event ids whose valid copies disagree, with what changed and the value kept."""
    typed = F.struct(*[F.col(c) for c in S.EVENT_KEYS])
    per_id = (
        valid.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("valid_copies"),
            F.count_distinct(typed).alias("_versions"),
            F.count_distinct(F.struct("value")).alias("_values"),
            F.count_distinct(F.struct("event_ts")).alias("_times"),
        )
        .filter((F.col("valid_copies") >= 2) & (F.col("_versions") > 1))
    )
    kept = stored.select("event_id", F.col("value").alias("kept_value"))
    return per_id.join(kept, "event_id", "left").select(
        "event_id",
        "valid_copies",
        (F.col("_values") > 1).alias("value_changed"),
        (F.col("_times") > 1).alias("event_ts_changed"),
        "kept_value",
    )


def unknown_keys(lines: DataFrame, body: str = "body") -> DataFrame:
    """Top-level JSON keys the event schema does not know, with the lines carrying each.

    Keys are read per line in the JVM; lines that are not a JSON object are ignored.
    """
    keys = F.when(json_object(body, S.EVENT_JSON).isNotNull(), F.array_distinct(F.json_object_keys(F.col(body))))
    known = F.array(*[F.lit(k) for k in S.EVENT_KEYS])
    return (
        lines.select(F.explode(F.array_except(keys, known)).alias("key_name"))
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
