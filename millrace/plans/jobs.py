"""Pipeline jobs: ingest landed files, refresh the hourly rollup, refresh the graph.

Each job reads and writes the tables of a :class:`Warehouse`. A batch of landed
files is applied as if its files were loaded one after another in ascending
name order, which a single ordering per event id expresses (see
:func:`millrace.operators.validation.dedup_file_by_file`), so a batch costs a
fixed number of Spark jobs however many files it holds.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import schemas as S
from millrace.operators import graph, rollup, validation
from millrace.plans.warehouse import Warehouse
from millrace.session import settled
from millrace.sources.store import conform


def ingest_summary(tagged: DataFrame) -> DataFrame:
    """Per landed file: input rows, valid rows after its own dedup, dead rows, dropped duplicates."""
    valid = F.col("reason") == F.lit("")
    per_file = tagged.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_distinct(F.when(valid, F.col("event_id"))).alias("valid_rows"),
        F.count_if(~valid).alias("dead_rows"),
    )
    return per_file.withColumn(
        "duplicate_rows", F.col("input_rows") - F.col("valid_rows") - F.col("dead_rows")
    )


@dataclass
class LoadReport:
    """What one ingest batch reports: per-file counts and a few sample rejects."""

    batch_id: str
    summary: DataFrame
    sample_rejects: DataFrame


def load_id(batch: DataFrame) -> str:
    """An id that only a load of the same landed files has."""
    files = batch.select("feed_file").distinct()
    r = files.agg(F.min("feed_file"), F.count("*"), F.sum(F.xxhash64("feed_file").cast("decimal(38,0)"))).first()
    return "load-" + hashlib.md5(repr(tuple(map(str, r))).encode()).hexdigest()


def keep_rejected_whole(feed: DataFrame) -> DataFrame:
    """A typed and tagged feed whose rejected rows also carry `sent`, all fields as they arrived."""
    tagged = validation.tag_feed(feed.withColumn("sent", F.struct(*S.EVENT_KEYS)))
    return tagged.withColumn("sent", F.when(F.col("reason") != "", F.col("sent")))


def ingest_batch(wh: Warehouse, feed: DataFrame, batch_id: str | None = None) -> LoadReport:
    """Validate, quarantine, deduplicate and upsert one batch of landed files, in one step."""
    batch_id = batch_id or load_id(feed)
    tagged = settled(keep_rejected_whole(feed), "tagged")
    versions = file_versions(tagged)
    with wh.one_step():
        store_batch(wh, tagged, versions, batch_id, wh.events.matching(versions.filter("is_last"), ["event_id"]))
    return LoadReport(batch_id, ingest_summary(tagged), validation.dead_letters(tagged).limit(5))


def ingest_single_load(wh: Warehouse, feed: DataFrame, batch_id: str | None = None) -> None:
    """Ingest a feed whose files count as one load: the latest arrival of all wins, in one step."""
    tagged = settled(keep_rejected_whole(feed), "tagged")
    rows = settled(validation.dedup_single_load(validation.valid_rows(tagged).drop("sent")), "latest")
    with wh.one_step():
        record_load(wh, tagged, batch_id or load_id(feed))
        upsert_events(wh, rows, wh.events.matching(rows, ["event_id"]))


def record_load(wh: Warehouse, tagged: DataFrame, batch_id: str) -> None:
    """Keep a tagged load's rejected rows, and its files as loaded."""
    wh.rejected.append(tagged.filter(F.col("reason") != ""))
    files = tagged.select("feed_file").distinct()
    wh.files.append(files.select("feed_file", F.lit(batch_id).alias("batch_id"), F.localtimestamp().alias("committed_at")))


def file_versions(tagged: DataFrame) -> DataFrame:
    """The valid row that each file of a tagged batch gives for each event, worked out once."""
    return settled(validation.versions_by_file(validation.valid_rows(tagged).drop("sent")), "versions")


def store_batch(wh: Warehouse, tagged: DataFrame, versions: DataFrame, batch_id: str, stored: tuple[DataFrame, list]) -> None:
    """Change events, superseded rows, dead letters and loaded files by a tagged batch.

    `versions` are its :func:`file_versions`, and `stored` is what the event table holds of their events.
    """
    record_load(wh, tagged, batch_id)
    upsert_events(wh, versions.filter("is_last"), stored, versions.filter("NOT is_last"))


def upsert_events(wh: Warehouse, rows: DataFrame, stored: tuple[DataFrame, list], passed_over: DataFrame | None = None) -> None:
    """Store event rows by id and keep those that they replace, and rows `passed_over`, as superseded.

    `stored` has the rows to replace and their dates, as the event table's `matching` finds them.
    """
    replaced, dates = stored
    earlier = replaced.select(*wh.superseded.columns)
    wh.superseded.append(earlier if passed_over is None else earlier.unionByName(passed_over.select(*wh.superseded.columns)))
    wh.events.upsert(rows.withColumn("created_at", F.localtimestamp()), ["event_id"], key_fixes_partition=False, held_in=dates)


def pending_loads(wh: Warehouse, feed: DataFrame, files_per_batch: int | None) -> Iterator[DataFrame]:
    """The rows of the next files that are not committed, in file order, until none is left.

    The caller commits each batch before it asks for the next. With ``files_per_batch=None``
    everything pending is one batch. Otherwise one batch's file names at a time reach the Spark
    driver and become an ``isin`` filter, which prunes landed files laid out by name.
    """
    files = feed.select("feed_file").distinct().persist()
    try:
        while True:
            committed = wh.committed_files().select("feed_file")
            left = files.join(committed, "feed_file", "left_anti")
            if files_per_batch is None:
                if not left.isEmpty():
                    yield feed if committed.isEmpty() else feed.join(committed, "feed_file", "left_anti")
                return
            names = [r[0] for r in left.orderBy("feed_file").limit(files_per_batch).collect()]
            if not names:
                return
            yield feed.filter(F.col("feed_file").isin(names))
    finally:
        files.unpersist()


def ingest_files(
    wh: Warehouse,
    feed: DataFrame,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> list[LoadReport]:
    """Load every landed file not yet committed, in ascending order, batch by batch.

    ``files_per_batch=None`` loads all pending files as one batch. Committed files are never
    loaded again, whatever has landed since. ``max_batches`` stops after that many batches.
    """
    return [ingest_batch(wh, rows) for rows in islice(pending_loads(wh, feed, files_per_batch), max_batches)]


def refresh_hourly(
    wh: Warehouse, events: DataFrame, lookback: dt.timedelta | None = rollup.DEFAULT_LOOKBACK, arrivals: DataFrame | None = None
) -> int:
    """Recompute the dirty buckets from ``events`` and upsert them into the rollup.

    Returns the number of buckets written; nothing is written when none is dirty.
    ``lookback=None`` rebuilds every bucket (the first-load mode). When
    ``events`` carries the table's ``event_date`` partition column, only the
    dates of dirty buckets are re-read; with the warehouse's ``arrivals`` no other date is read at all.
    """
    partition = "event_date" if "event_date" in events.columns else None
    rows = settled(conform(rollup.refreshed_buckets(rollup.signals(events), lookback, partition, arrivals), S.ROLLUP), "refreshed-buckets")
    n = rows.count()
    if n:
        wh.rollup.upsert(rows, S.ROLLUP_KEY, key_fixes_partition=True)
    return n


def refresh_graph(wh: Warehouse, events: DataFrame) -> int:
    """Rebuild the edges from ``events`` and write those that are new or have another ``valid_from``.

    Returns how many were written.
    """
    return upsert_changed_edges(wh, graph.build_edges(events))


def follow_events(wh: Warehouse) -> int:
    """Bring the stored edges in line with the event table from the dates' first sightings.

    Gives what :func:`refresh_graph` gives over the whole event table, without reading it. An
    edge that is first seen later than before, since its first event was corrected, moves too.
    """
    sightings = wh.sightings.read().withColumnRenamed("valid_from", "event_ts")
    return upsert_changed_edges(wh, graph.collapse_edges(sightings))


def upsert_changed_edges(wh: Warehouse, rebuilt: DataFrame) -> int:
    same = ["edge_id", "valid_from"]
    edges = settled(conform(rebuilt.join(wh.edges.read().select(*same), same, "left_anti"), S.EDGES), "changed-edges")
    n = edges.count()
    if n:
        wh.edges.upsert(edges, S.EDGE_KEY, key_fixes_partition=True)
    return n


def run_pipeline(wh: Warehouse, feed: DataFrame, lookback: dt.timedelta | None = rollup.DEFAULT_LOOKBACK) -> list[LoadReport]:
    """Ingest every pending landed file, then refresh the hourly rollup, then the graph.

    The three steps run in order in one application and an error stops the run.
    Use :func:`millrace.plans.full_run.full_run` to refresh after every file.
    """
    reports = ingest_files(wh, feed)
    refresh_hourly(wh, wh.events.read(with_partition=True), lookback, wh.arrivals.read())
    follow_events(wh)
    return reports


def seed(wh: Warehouse, stored_rollup: DataFrame | None = None, stored_edges: DataFrame | None = None) -> None:
    """Load existing rollup and edge tables into a warehouse before its first run."""
    if stored_rollup is not None:
        wh.rollup.overwrite(stored_rollup, trusted=True)
    if stored_edges is not None:
        wh.edges.overwrite(stored_edges, trusted=True)
