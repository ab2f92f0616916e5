"""What an hourly check for silent machines would have raised, given what had landed by then.

A check sees the event table as it stood at its hour, not as later files left it. So each
version of an event counts from the hour its file had landed until the hour a file that
replaces it had. All versions become steps up and down per machine and hour, and
a running sum over those tells at which checks a machine had signals, and recent ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import hour_of, ts_literal
from millrace.operators import validation

HOUR = dt.timedelta(hours=1)


def landed_by(feed_file: str) -> Column:
    """The end of the hour in which a file landed, by the dt= and hr= in its name; else null."""
    day, hour = (F.regexp_extract(feed_file, part, 1) for part in (r"\bdt=(\d{4}-\d{2}-\d{2})/", r"/hr=(\d{2})/"))
    return F.concat(day, F.lit(" "), hour, F.lit(":00:00")).try_cast("timestamp_ntz") + HOUR


def known_signals(tagged: DataFrame) -> DataFrame:
    """Each version of each signal that a check can see, from `known_from` until before `known_until`.

    `known_until` is null for the rows of the event table that all files leave.
    """
    later = Window.partitionBy("event_id").orderBy("feed_file").rowsBetween(1, Window.unboundedFollowing)
    versions = validation.versions_by_file(validation.valid_rows(tagged)).withColumn("known_from", landed_by("feed_file"))
    seen = versions.filter("known_from IS NOT NULL").withColumn("known_until", F.min("known_from").over(later))
    seen = seen.filter("source = 'machine_signal' AND (known_until IS NULL OR known_until > known_from)")
    return seen.select("machine_id", "event_ts", "known_from", "known_until")


def silence_alerts(tagged: DataFrame) -> DataFrame:
    """One row per machine and unbroken run of hourly checks that found it silent.

    Checks run at every full hour from the end of the first landing hour of the typed and tagged
    feed to the end of its last. A machine is silent if signals of it are known, but none from the
    hour before the check or later. `cleared_at` is null while the alert stands. `false_alarm` tells
    that a signal from the hour before the alert arrived after all. Files whose names hold no
    landing hour are not seen.
    """
    last = tagged.agg(F.max(landed_by("feed_file"))).first()[0]
    last_check = ts_literal(last) if last else F.lit(None).cast("timestamp_ntz")
    signals = known_signals(tagged)
    # Many signals of a machine share their hours; only one row for all of them goes on.
    hours = signals.groupBy("machine_id", "known_from", "known_until", hour_of("event_ts").alias("hour")).agg(
        F.count("*").alias("n"), F.max("event_ts").alias("latest")
    )
    # Least first: far future times must not overflow.
    heard_until = F.least("known_until", F.least("hour", last_check) + HOUR + HOUR)
    heard = F.when(heard_until > F.col("known_from"), F.col("n")).otherwise(0)
    lasting = F.when(F.col("known_until").isNull(), F.col("latest"))
    none = F.lit(None).cast("timestamp_ntz")
    steps = F.inline(
        F.array(
            F.struct(F.col("known_from").alias("at"), F.col("n").alias("known"), heard.alias("heard"), lasting.alias("latest")),
            F.struct(F.col("known_until").alias("at"), (-F.col("n")).alias("known"), F.lit(0).alias("heard"), none.alias("latest")),
            F.struct(heard_until.alias("at"), F.lit(0).alias("known"), (-heard).alias("heard"), none.alias("latest")),
        )
    )
    per_hour = hours.select("machine_id", steps).filter(F.col("at") <= last_check).groupBy("machine_id", "at")
    by_time = Window.partitionBy("machine_id").orderBy("at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = per_hour.agg(F.sum("known").alias("known"), F.sum("heard").alias("heard"), F.max("latest").alias("latest")).select(
        "machine_id", "at",
        ((F.sum("known").over(so_far) > 0) & (F.sum("heard").over(so_far) == 0)).alias("silent"),
        F.max("latest").over(so_far).alias("latest"),
    )
    changes = states.withColumn("before", F.lag("silent", 1, False).over(by_time)).filter("silent != before")
    alerts = changes.withColumn("cleared_at", F.lead("at").over(by_time)).filter("silent")
    alerts = alerts.select("machine_id", F.col("at").alias("raised_at"), "latest", "cleared_at")

    # Signals that were replaced later counted too while they were known.
    replaced = hours.filter("known_until IS NOT NULL").groupBy("machine_id", "known_from", "known_until").agg(F.max("latest").alias("latest"))
    was_known = (F.col("a.machine_id") == F.col("r.machine_id")) & F.col("a.raised_at").between(F.col("r.known_from"), F.col("r.known_until") - HOUR)
    replaced = alerts.alias("a").join(replaced.alias("r"), was_known).groupBy("a.machine_id", "a.raised_at").agg(F.max("r.latest").alias("replaced"))
    arrived = hours.filter("known_until IS NULL").select("machine_id", (F.col("hour") + HOUR).alias("raised_at"), F.lit(True).alias("arrived")).distinct()
    return (
        alerts.join(replaced, ["machine_id", "raised_at"], "left").join(arrived, ["machine_id", "raised_at"], "left")
        .select("machine_id", "raised_at", F.greatest("latest", "replaced").alias("last_signal_ts"), "cleared_at", F.coalesce("arrived", F.lit(False)).alias("false_alarm"))
    )
