"""Every state that the event table has had, from the rows that loads have replaced.

A load keeps the rows that it replaces (:class:`millrace.plans.warehouse.Warehouse`), so the
history is stored with the tables and grows in the same step as they do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace import schemas as S
from millrace.plans.warehouse import Warehouse


def _versions(wh: Warehouse) -> DataFrame:
    """Each version of each event, with when the files that began and ended it were loaded."""
    columns = [*S.EVENT_KEYS, "feed_file"]
    rows = wh.events.read_all().select(*columns, F.lit(True).alias("stored"))
    rows = rows.unionByName(wh.superseded.read_all().select(*columns, F.lit(False).alias("stored")))
    loaded = wh.committed_files().groupBy("feed_file").agg(F.min("committed_at").alias("loaded_at"))
    event = Window.partitionBy("event_id")
    order = event.orderBy("stored", "loaded_at", "feed_file")
    whole = F.struct(*S.EVENT_KEYS)
    begins = (
        rows.join(loaded, "feed_file", "left")
        .withColumns({"is_new": ~whole.eqNullSafe(F.lag(whole).over(order)), "is_kept": F.max("stored").over(event)})
        .filter("is_new AND is_kept")
    )
    place = F.struct("loaded_at", "feed_file")
    return begins.withColumns({"version": F.row_number().over(order).cast("long"), "since": place, "until": F.lead(place).over(order)})


def event_history(wh: Warehouse) -> DataFrame:
    """One row per event and version, from the file that brought it until the one that replaced it.

    A version begins when a load stores a row for a new event, or one that differs from the stored
    row in any column; going back to earlier values begins one too. `known_until` is null for the
    version in the event table. Purged events have no history.
    """
    known = [F.col("since.feed_file").alias("known_from"), F.col("until.feed_file").alias("known_until")]
    return _versions(wh).select("event_id", "version", *known, *[c for c in S.EVENT_KEYS if c != "event_id"])


def events_after(wh: Warehouse, feed_file: str) -> DataFrame:
    """The event table as it stood after `feed_file` was loaded; empty for a file that never was."""
    at = wh.committed_files().filter(F.col("feed_file") == feed_file).groupBy("feed_file").agg(F.min("committed_at").alias("loaded_at"))
    moment = F.struct("at.loaded_at", "at.feed_file")
    known = (F.col("v.since") <= moment) & (F.col("v.until").isNull() | (F.col("v.until") > moment))
    # One row at most stands for the file.
    return _versions(wh).alias("v").join(F.broadcast(at.alias("at")), known).select(*[f"v.{c}" for c in S.EVENT_KEYS])
