"""Upkeep of the stored tables: packing the small files that loads leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.plans.warehouse import Warehouse

#: Two files of a partition that together are smaller than this are packed into one.
TARGET_BYTES = 128 * 1024 * 1024


def compact_tables(wh: Warehouse, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Pack the small files of all stored tables; no row changes.

    Each table changes in one step, so readers see every row once at any moment, and a run that
    is cut off has packed some tables and left the others as they were. Returns for the events,
    dead letters, rollup and edges their rows and how many files a full read opened before and
    opens after. A second run writes nothing.
    """
    reported = {"raw_events": wh.events, "dead_letter_events": wh.rejected, "machine_signal_hourly": wh.rollup, "context_edges": wh.edges}
    before = {name: table.file_count() for name, table in reported.items()}
    for table in wh.tables():
        table.compact(target_bytes)
    rows = [(name, table.read_all().count(), before[name], table.file_count()) for name, table in reported.items()]
    return wh.spark.createDataFrame(rows, "table_name string, rows long, files_before long, files_after long")
