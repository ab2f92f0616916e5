"""The alert log of the hourly check for silent machines."""

from __future__ import annotations

from millrace.operators import alerts, validation
from tests.rows import landed_rows, signal


def _alerts(spark, rows):
    out = alerts.silence_alerts(validation.tag_feed(landed_rows(spark, rows))).collect()
    return sorted((r[0], *(t and str(t)[11:16] for t in r[1:4]), r[4]) for r in out)


def _at(hour: int, event_id: str, machine: str, minute: str, gateway: str = "a"):
    time = f"2026-05-04T{minute}:00Z"
    return signal(event_id, machine, time, time, 1.0, feed_file=f"landing/dt=2026-05-04/hr={hour:02}/gw-{gateway}.jsonl")


def test_alerts_are_raised_cleared_and_refuted(spark):
    rows = [
        _at(8, "a1", "M-1", "08:30"),
        # Sent at 09:20, landed after 12:00: the alert of 10:00 was false.
        _at(12, "a2", "M-1", "09:20"),
        _at(12, "a3", "M-1", "12:40"),
        _at(14, "b1", "M-2", "14:59"),
    ]
    assert _alerts(spark, rows) == [("M-1", "10:00", "08:30", "13:00", True), ("M-1", "14:00", "12:40", None, False)]


def test_a_correction_counts_from_its_landing(spark):
    rows = [
        _at(8, "a1", "M-1", "08:30"),
        # The same event, moved to another machine an hour later.
        _at(9, "a1", "M-2", "08:30"),
        _at(11, "c1", "M-3", "11:00"),
    ]
    assert _alerts(spark, rows) == [("M-2", "10:00", "08:30", None, False)]


def test_no_rows_and_files_without_an_hour(spark):
    assert _alerts(spark, []) == []
    assert _alerts(spark, [signal("a", "M-1", "2026-05-04T08:00:00Z", "2026-05-04T08:00:00Z", 1.0, feed_file="x.jsonl")]) == []
