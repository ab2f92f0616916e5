"""Validation, quarantine and dedup of landed rows."""

from __future__ import annotations

import datetime as dt

from millrace.operators import validation
from tests.rows import landed_rows, signal

D = "2026-04-30"


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_latest_valid_copy_wins_whole(spark):
    """The latest copy is invalid; of the others the later arrival wins, though it knows less."""
    copy = lambda arrival, value, **kw: signal("r", "kiln", f"{D} 01:00:00", f"{D} {arrival}", value, metric="temperature", **kw)
    feed = landed_rows(spark, [copy("05:00:00", 5, unit="K"), copy("07:00:00", 7), copy("06:00:00", 6, unit="K"), copy("08:00:00", None)])
    (kept,) = validation.stored_events(feed).collect()
    assert (kept.value, kept.unit, kept.ingestion_ts) == (7.0, None, _ts(f"{D} 07:00:00"))


def test_each_missing_field_is_named(spark):
    """One made-up reading at a time lacks one field; a machine's metadata needs no metric."""
    whole = signal("r", "kiln", f"{D} 01:00:00", f"{D} 01:00:01", 5)
    reasons = {
        "event_id": "Missing event_id; ",
        "source": "Invalid or missing source; ",
        "machine_id": "Missing machine_id; ",
        "event_ts": "Invalid or missing event_ts; ",
        "ingestion_ts": "Invalid or missing ingestion_ts; ",
        "metric": "Missing metric or value for machine_signal; ",
    }
    rows = [{**whole, field: None, "unit": field} for field in reasons] + [{**whole, "source": "machine_metadata", "metric": None, "unit": "none"}]
    tagged = {r.unit: r.reason for r in validation.tag_feed(landed_rows(spark, rows)).collect()}
    assert tagged == {**reasons, "none": ""}


def test_every_rule_reported_in_order(spark):
    # A line whose every field is missing fails the five envelope rules, in order.
    feed = landed_rows(spark, [{}])
    reason = validation.tag_feed(feed).first().reason
    assert reason == (
        "Missing event_id; Invalid or missing source; Missing machine_id; "
        "Invalid or missing event_ts; Invalid or missing ingestion_ts; "
    )


def test_timestamp_spellings(spark):
    spellings = {
        "2026-03-05T08:05:12Z": _ts("2026-03-05 08:05:12"),
        "2026-03-05 08:05:12": _ts("2026-03-05 08:05:12"),
        "2026-03-05T08:05:12+02:00": _ts("2026-03-05 08:05:12"),
        "2026-03-05T08:05:12-05:00": _ts("2026-03-05 08:05:12"),
        "2026-03-05T08:05:12.250000Z": _ts("2026-03-05 08:05:12.250000"),
        "2026-03-05": None,
        "08:05:00": None,
        "1772701500": None,
        "2026-02-30T08:05:12Z": None,
        "2026/03/05 08:05": None,
        "not-a-timestamp": None,
        "": None,
    }
    rows = [{"event_ts": s, "line_no": i} for i, s in enumerate(spellings)]
    typed = validation.type_events(landed_rows(spark, rows)).orderBy("line_no").collect()
    assert [r.event_ts for r in typed] == list(spellings.values())


def test_value_must_be_a_finite_number(spark):
    values = {"4.5": 4.5, "-0.04": -0.04, "NaN": None, "abc": None, "1,5": None, "": None, "Infinity": None}
    rows = [{"value": v, "line_no": i} for i, v in enumerate(values)]
    typed = validation.type_events(landed_rows(spark, rows)).orderBy("line_no").collect()
    assert [r.value for r in typed] == list(values.values())


def test_blank_ids_are_missing_but_other_text_is_exact(spark):
    feed = landed_rows(
        spark,
        [
            signal("", "M-1", f"{D} 08:05:00", f"{D} 08:06:00", 1),
            signal("e-1 ", "m-1", f"{D} 08:05:00", f"{D} 08:06:00", 1, metric="Vibration"),
        ],
    )
    tagged = validation.tag_feed(feed).orderBy("line_no").collect()
    assert tagged[0].event_id is None and tagged[0].reason == "Missing event_id; "
    assert (tagged[1].event_id, tagged[1].machine_id, tagged[1].metric, tagged[1].reason) == (
        "e-1 ", "m-1", "Vibration", ""
    )


def test_invalid_newer_copy_does_not_displace_valid_one(spark):
    feed = landed_rows(
        spark,
        [
            signal("e1", "M-1", f"{D} 08:05:00", f"{D} 08:06:00", 5),
            signal("e1", "M-1", f"{D} 08:05:00", f"{D} 09:06:00", None),
        ],
    )
    tagged = validation.tag_feed(feed)
    stored = validation.stored_events(feed).collect()
    assert [(r.event_id, r.value) for r in stored] == [("e1", 5.0)]
    assert validation.dead_letters(tagged).count() == 1


def test_ties_go_to_the_first_line(spark):
    feed = landed_rows(
        spark,
        [
            signal("e1", "M-1", f"{D} 08:05:00", f"{D} 08:06:00", 1, line_no=7),
            signal("e1", "M-1", f"{D} 08:05:00", f"{D} 08:06:00", 2, line_no=3),
        ],
    )
    valid = validation.valid_rows(validation.tag_feed(feed))
    assert validation.dedup_single_load(valid).first().value == 2.0
    assert validation.stored_events(feed).first().value == 2.0


def test_later_file_wins_even_when_older(spark):
    feed = landed_rows(
        spark,
        [
            signal("e1", "M-1", f"{D} 08:05:00", f"{D} 10:00:00", 1, feed_file="landing/dt=2026-04-30/hr=10/a.jsonl"),
            signal("e1", "M-1", "2026-04-29 08:05:00", f"{D} 09:00:00", 2, feed_file="landing/dt=2026-04-30/hr=11/a.jsonl"),
        ],
    )
    stored = validation.stored_events(feed).collect()
    assert [(r.value, r.event_ts.day) for r in stored] == [(2.0, 29)]
    valid = validation.valid_rows(validation.tag_feed(feed))
    assert validation.dedup_single_load(valid).first().value == 1.0


def test_dedup_sorts_rows_only_after_the_shuffle(spark):
    # Made-up rows: one event sent again in a later file, and one sent once.
    rows = [("e1", "f1", 9, 1), ("e1", "f2", 3, 1), ("e1", "f2", 3, 2), ("e2", "f1", 1, 3)]
    kept = validation.dedup_file_by_file(spark.createDataFrame(rows, "event_id string, feed_file string, ingestion_ts int, line_no int"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.index("Exchange") :]
    assert sorted(map(tuple, kept.collect())) == [("e1", "f2", 3, 1), ("e2", "f1", 1, 3)]
