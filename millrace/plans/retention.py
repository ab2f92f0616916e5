"""Retention of the stored event table by event date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from millrace.plans.warehouse import Warehouse


def purge_events(wh: Warehouse, cutoff: dt.datetime) -> list[dt.date]:
    """Drop stored events dated before ``cutoff``; the rollup and graph are not touched.

    Date partitions wholly before the cutoff are cleared without being read. When
    the cutoff falls inside a day, that one partition is rewritten without its
    expired rows. Returns the dates that were cleared.
    """
    if not wh.events.exists():
        return []
    table = wh.events.read(with_partition=True)
    # Partition values only: one small list of dates.
    dates = [r[0] for r in table.select("event_date").distinct().collect()]
    expired = sorted(d for d in dates if d is not None and d < cutoff.date())
    with wh.one_step():
        if expired:
            wh.events.clear_partitions(expired)
        if cutoff.time() != dt.time(0) and cutoff.date() in dates:
            cut = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
            table = wh.events.read_all()
            keep = table.filter((F.col("event_date") == F.lit(cutoff.date())) & (F.col("event_ts") >= cut))
            wh.events.overwrite(keep, [cutoff.date()])
    return expired
