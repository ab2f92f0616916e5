"""The stored tables of one plant under one root folder.

- ``events``, by event date: the typed event table, one row per event id, with the landed line
  that each row came from.
- ``superseded``, by landing day: the valid rows that are not in the event table because a later
  file sent the event again, so that an event can fall back to an earlier row.
- ``dead_letters``, by landing day: rejected rows with reasons, kept whole as they were sent.
- ``files``, by landing day: the landed files that are loaded.
- ``rollup``, by date: the hourly signal rollup.
- ``edges``, by a hash of the edge id: the context graph.
- ``arrivals`` and ``sightings``, by event date: of each date in the event table, the latest arrival
  of a signal and the first sighting of each edge. They are worked out again for the dates that a
  change of the event table touches, and spare later jobs a scan of all others.

All of them change in whole steps (:mod:`millrace.sources.store`): a load that is cut off at any
point has changed nothing, and one that is done has changed all tables at once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace import schemas as S
from millrace.operators import graph, rollup
from millrace.operators.quality import assert_constraints, constraint_report
from millrace.sources.store import PartitionedTable, Store

#: Folders that the context graph is spread over.
EDGE_BUCKETS = 16

POSITION = ("feed_file", "line_no")


def _keeps(name: str, key: list[str], required: list[str], domains: Mapping[str, Sequence[str]] | None = None) -> Callable[[DataFrame], None]:
    """A check that rows keep a table's constraints."""
    return lambda rows: assert_constraints(constraint_report(rows, name, key, required, domains))


def landing_day() -> F.Column:
    """The day in the name of a landed file."""
    day = F.regexp_extract(F.coalesce("feed_file", F.lit("")), r"dt=(\d{4}-\d{2}-\d{2})/", 1)
    return F.when(day == "", "other").otherwise(day)


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    store: Store = field(init=False)
    events: PartitionedTable = field(init=False)
    superseded: PartitionedTable = field(init=False)
    rejected: PartitionedTable = field(init=False)
    files: PartitionedTable = field(init=False)
    rollup: PartitionedTable = field(init=False)
    edges: PartitionedTable = field(init=False)
    arrivals: PartitionedTable = field(init=False)
    sightings: PartitionedTable = field(init=False)

    def __post_init__(self) -> None:
        self.store = Store(self.spark, self.root)
        table = lambda name, *rest, **more: PartitionedTable(self.store, name, *rest, **more)
        keeps_events = _keeps("events", ["event_id"], S.EVENTS_REQUIRED, {"source": S.SUPPORTED_SOURCES})
        position = [T.StructField("feed_file", T.StringType()), T.StructField("line_no", T.LongType())]
        events = T.StructType(S.EVENTS_STORED.fields + position)
        self.events = table("events", events, "event_date", F.to_date("event_ts"), hidden=POSITION, check=keeps_events, follow=self._renew_dates)
        self.superseded = table("superseded", T.StructType(S.EVENTS.fields + position), "landing_day", landing_day())
        sent = T.StructField("sent", S.EVENT_JSON)
        self.rejected = table("dead_letters", T.StructType(S.DEAD_LETTERS.fields + position + [sent]), "landing_day", landing_day())
        files = [T.StructField("batch_id", T.StringType()), position[0], T.StructField("committed_at", T.TimestampNTZType())]
        self.files = table("files", T.StructType(files), "landing_day", landing_day())
        self.rollup = table("rollup", S.ROLLUP, "hour_date", F.to_date("hour_start"), check=_keeps("rollup", S.ROLLUP_KEY, S.ROLLUP_REQUIRED))
        bucket = F.pmod(F.xxhash64("edge_id"), F.lit(EDGE_BUCKETS)).cast("int")
        self.edges = table("edges", S.EDGES, "edge_bucket", bucket, check=_keeps("edges", S.EDGE_KEY, S.EDGES_REQUIRED))

        arrivals = [T.StructField("event_date", T.DateType()), T.StructField("latest_arrival", T.TimestampNTZType())]
        self.arrivals = table("arrivals", T.StructType(arrivals), "day", F.col("event_date"))
        sightings = [f for f in S.EDGES.fields if f.name not in ("edge_id", "created_at")]
        self.sightings = table("sightings", T.StructType(sightings), "event_date", F.to_date("valid_from"))

    def _renew_dates(self, events: DataFrame, dates: list[str]) -> None:
        signals = rollup.signals(events).groupBy("event_date").agg(F.max("ingestion_ts").alias("latest_arrival"))
        self.arrivals.overwrite(signals, dates)
        self.sightings.overwrite(graph.first_sightings(events, "event_date"), dates)

    def tables(self) -> list[PartitionedTable]:
        """All stored tables, those for bookkeeping too."""
        return [self.events, self.superseded, self.rejected, self.files, self.rollup, self.edges, self.arrivals, self.sightings]

    def one_step(self) -> AbstractContextManager[None]:
        """All changes inside become visible together, or none of them."""
        return self.store.one_step()

    def dead_letters(self) -> DataFrame:
        """Event id, machine id and reasons of every rejected row."""
        return self.rejected.read().select(*[f.name for f in S.DEAD_LETTERS.fields])

    def committed_files(self) -> DataFrame:
        """The landed files that are loaded, with the load that did it."""
        return self.files.read()

    def has_load(self, batch_id: str) -> bool:
        """Whether a load of this id is done."""
        return not self.committed_files().filter(F.col("batch_id") == batch_id).isEmpty()
