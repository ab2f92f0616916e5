"""Lenient parsing of landed text against a plain Python parser, on generated spellings."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.operators import validation
from tests.rows import landed_rows

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def python_parse(text):
    m = ISO.match(text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, frac, _ = m.groups()
    micros = int((frac or ".0")[1:7].ljust(6, "0"))
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None


def python_value(text):
    if not text:
        return None
    try:
        v = float(text.strip())
    except ValueError:
        return None
    return v if v == v and abs(v) != float("inf") else None


digits = st.integers(min_value=0, max_value=99)
spellings = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, sep, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
        st.integers(1990, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), digits, digits,
        st.sampled_from(["T", " ", "t", "_"]),
        st.sampled_from(["", ".5", ".250000", ".123456", ".1234567"]),
        st.sampled_from(["", "Z", "+02:00", "-05:00", "+0200", "z"]),
    ),
    st.sampled_from(["", "not-a-timestamp", "08:05:00", "2026-03-05", "1772701500", "2026/03/05 08:05"]),
)
numbers = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.sampled_from(["", "abc", "1,5", "NaN", "-0", "1e400", ".5", "5.", "+3", "n/a", "--", "err:E42"]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(spellings, numbers), min_size=1, max_size=40))
def test_parsing_matches_plain_python(spark, rows):
    feed = landed_rows(spark, [{"event_ts": t, "value": v, "line_no": i} for i, (t, v) in enumerate(rows)])
    got = validation.type_events(feed).orderBy("line_no").collect()
    for (t, v), r in zip(rows, got):
        assert r.event_ts == python_parse(t), t
        assert r.value == python_value(v), v
