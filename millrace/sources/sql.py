"""Parameterised SQL over the stored tables of a warehouse.

The tables are registered as temporary views under their own names
(``raw_events``, ``dead_letter_events``, ``machine_signal_hourly``,
``context_edges``) and the statement runs through ``spark.sql`` with named
parameters bound by Spark, so values are never pasted into the SQL text.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_views(spark: SparkSession, warehouse) -> list[str]:
    """Register the warehouse tables as temporary views; returns their names."""
    views = {
        "raw_events": warehouse.events.read(),
        "dead_letter_events": warehouse.dead_letters(),
        "machine_signal_hourly": warehouse.rollup.read(),
        "context_edges": warehouse.edges.read(),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def table_query(spark: SparkSession, warehouse, query: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``query`` over the warehouse tables with named parameters (``:name``) bound."""
    register_views(spark, warehouse)
    return spark.sql(query, args=dict(args or {}))
