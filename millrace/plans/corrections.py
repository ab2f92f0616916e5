"""Jobs that correct what is stored: replay rejected rows, import history, take back files.

Each works out which stored rows change, then writes the dates, hourly buckets and edges that
these rows touch, all in one step. Running one again changes nothing more.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import schemas as S
from millrace.operators import graph, rollup, validation
from millrace.plans import jobs
from millrace.plans.warehouse import Warehouse
from millrace.session import settled
from millrace.sources.store import conform, replace_by_key

def _change_events(wh: Warehouse, before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Put the rows `after` in the place of the stored rows `before`.

    Returns the hourly buckets that gained, lost or changed a signal, the rollup rows of those
    that have signals, and all edges that the events then support.
    """
    changed = before.select("event_id", "event_ts").union(after.select("event_id", "event_ts")).persist()
    dates = [r[0] for r in changed.select(F.to_date("event_ts")).distinct().collect()]
    others = wh.events.read_all().filter(F.col("event_date").isin(dates)).join(changed.select("event_id"), "event_id", "left_anti")
    stamped = after.withColumn("created_at", F.localtimestamp())
    columns = [*wh.events.columns, *wh.events.hidden]
    content = others.select(*columns).unionByName(stamped.select(*columns))
    wh.events.overwrite(content, dates)
    signals = [rollup.with_bucket(rollup.signals(df)).select(*S.ROLLUP_KEY) for df in (before, after)]
    buckets = signals[0].union(signals[1]).distinct()
    rows = rollup.with_bucket(rollup.signals(content)).join(buckets, S.ROLLUP_KEY, "left_semi")
    sightings = wh.sightings.read_all().filter(~F.col("event_date").isin(dates)).drop("event_date").unionByName(graph.first_sightings(content))
    edges = graph.collapse_edges(sightings.withColumnRenamed("valid_from", "event_ts"))
    return buckets, conform(rollup.hourly_rollup(rows.drop("hour_start")), S.ROLLUP), edges


def import_history(wh: Warehouse, feed: DataFrame) -> None:
    """Add a feed of old exports as one load and refresh just the buckets and edges that it touches.

    Each event's latest valid arrival in the feed is added, or replaces the stored row whole,
    however old that is. Rows equal to the stored ones change nothing.
    """
    tagged = settled(jobs.keep_rejected_whole(feed), "tagged")
    rows = settled(validation.dedup_single_load(validation.valid_rows(tagged).drop("sent")), "latest")
    with wh.one_step():
        stored = settled(wh.events.matching(rows, ["event_id"])[0], "stored")
        whole = F.struct(*S.EVENT_KEYS)
        same = rows.select("event_id", whole.alias("row")).join(stored.select("event_id", whole.alias("old")), "event_id").filter(F.col("row").eqNullSafe(F.col("old")))
        new = settled(rows.join(same.select("event_id"), "event_id", "left_anti"), "new")
        if new.isEmpty() and wh.has_load(jobs.load_id(feed)):
            return
        replaced = stored.join(new.select("event_id"), "event_id", "left_semi")
        jobs.record_load(wh, tagged, jobs.load_id(feed))
        wh.superseded.append(replaced.select(*wh.superseded.columns))
        _, hours, edges = _change_events(wh, replaced, new)
        wh.rollup.upsert(settled(hours, "hours"), S.ROLLUP_KEY, key_fixes_partition=True)
        jobs.upsert_changed_edges(wh, edges)


def withdraw_files(wh: Warehouse, withdrawn: Column, first_rollup: DataFrame, first_edges: DataFrame) -> DataFrame:
    """Take back landed files, given by a condition on `feed_file`, as if they had never arrived.

    An event whose stored row came from them falls back to the row that the other files give, or
    disappears. Buckets and edges without events fall back to `first_rollup` and `first_edges`,
    the tables as they stood before any file. Returns each event whose row changed: event_id,
    action, and event time and value before and after.
    """
    gone = wh.events.read_all().filter(withdrawn).persist()
    spare = wh.superseded.read_all().filter(~withdrawn)
    order = [F.desc("feed_file"), F.desc("ingestion_ts"), F.asc("line_no")]
    back = validation.keep_first(spare.join(gone.select("event_id"), "event_id", "left_semi"), ["event_id"], order).drop("landing_day").persist()
    whole = F.struct(*S.EVENT_KEYS).alias("row")
    pairs = gone.select("event_id", whole).alias("o").join(back.select("event_id", whole).alias("n"), "event_id", "left")
    report = pairs.filter(~F.col("o.row").eqNullSafe(F.col("n.row"))).select(
        "event_id",
        F.when(F.col("n.row").isNull(), "removed").otherwise("restored").alias("action"),
        F.col("o.row.event_ts").alias("old_event_ts"), F.col("o.row.value").alias("old_value"),
        F.col("n.row.event_ts").alias("new_event_ts"), F.col("n.row.value").alias("new_value"),
    )
    with wh.one_step():
        if not gone.isEmpty():
            buckets, hours, edges = _change_events(wh, gone, back)
            dates = [r[0] for r in buckets.select(F.to_date("hour_start")).distinct().collect()]
            stored = wh.rollup.read().filter(F.to_date("hour_start").isin(dates)).join(buckets, S.ROLLUP_KEY, "left_anti")
            first = conform(first_rollup, S.ROLLUP, stamp=None).join(buckets, S.ROLLUP_KEY, "left_semi")
            wh.rollup.overwrite(stored.unionByName(replace_by_key(first.select(*S.ROLLUP_COLUMNS), hours, S.ROLLUP_KEY)), dates, trusted=True)
            all_edges = replace_by_key(conform(first_edges, S.EDGES, stamp=None), conform(edges, S.EDGES), S.EDGE_KEY)
            wh.edges.overwrite(all_edges, [r[0] for r in wh.edges.read_all().select("edge_bucket").distinct().collect()], trusted=True)
        for table in (wh.superseded, wh.rejected, wh.files):
            rows = table.read_all()
            days = [r[0] for r in rows.filter(withdrawn).select("landing_day").distinct().collect()]
            if days:
                table.overwrite(rows.filter(F.col("landing_day").isin(days) & ~withdrawn), days)
    return report


def replay_dead_letters(wh: Warehouse, respelt: Mapping[str, Column]) -> DataFrame:
    """Validate the stored dead letters again with other spellings, and store those that now pass.

    `respelt` gives fields of the rows as they were sent a new text. A recovered row never
    displaces one from a later file. Returns for each rule how many dead letters had failed it,
    how many of them are recovered, and how many events now have such a row.
    """
    dead = wh.rejected.read_all()
    sent = dead.select("landing_day", "feed_file", "line_no", "sent", F.col("reason").alias("failed"), "sent.*")
    tagged = validation.tag_feed(sent.withColumns(dict(respelt))).persist()
    recovered = tagged.filter(F.col("reason") == "")
    versions = validation.versions_by_file(recovered)
    stored, _ = wh.events.matching(recovered, ["event_id"])
    place = F.struct("feed_file", "ingestion_ts", -F.col("line_no"))
    later = stored.select("event_id", place.alias("stored"))
    ranked = versions.join(later, "event_id", "left").withColumn("wins", F.col("is_last") & (F.col("stored").isNull() | (place > F.col("stored")))).persist()
    winners = ranked.filter("wins")
    replaced = stored.join(winners.select("event_id"), "event_id", "left_semi")
    days = [r[0] for r in recovered.select("landing_day").distinct().collect()]
    if days:
        with wh.one_step():
            columns = wh.superseded.columns
            wh.superseded.append(ranked.filter("NOT wins").select(*columns).unionByName(replaced.select(*columns)))
            wh.rejected.overwrite(tagged.filter(F.col("landing_day").isin(days) & (F.col("reason") != "")), days)
            _change_events(wh, replaced, winners)

    rules = validation.validation_rules()
    had_failed = {r.name: F.col("failed").contains(r.text) for r in rules}
    counted = tagged.agg(
        *[F.count_if(f).alias(f"dead_{name}") for name, f in had_failed.items()],
        *[F.count_if(f & (F.col("reason") == "")).alias(f"back_{name}") for name, f in had_failed.items()],
    ).crossJoin(winners.agg(*[F.count_if(f).alias(f"kept_{name}") for name, f in had_failed.items()]))
    rows = [F.struct(F.lit(r.name).alias("rule"), *[F.col(f"{k}_{r.name}").alias(c) for k, c in (("dead", "dead_letters"), ("back", "recovered"), ("kept", "stored_events"))]) for r in rules]
    return counted.select(F.inline(F.array(*rows)))
