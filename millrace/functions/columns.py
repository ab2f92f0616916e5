"""Built-in column expressions: they stay in the JVM and inside whole-stage codegen.

All timestamps are ``TIMESTAMP_NTZ`` (wall time, no zone), so none of these
expressions depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_END = "_end_of_line"

# An ISO date-time: date, 'T' or space, time with seconds, an optional fraction and
# an optional 'Z' or +hh:mm / -hh:mm offset. The offset is dropped and the wall time kept.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# A number in decimals, with an optional exponent.
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """'' becomes null; every other text, blanks and case included, is kept."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def lenient_timestamp(c: Column | str) -> Column:
    """Parse one row's text to TIMESTAMP_NTZ, or null when it is not an ISO date-time.

    The shape is checked first, so bare dates, bare times and epoch numbers are
    refused; the NTZ cast then refuses impossible dates and drops a zone offset.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz"))


def finite_double(c: Column | str) -> Column:
    """The text as a double when it spells a finite decimal number, else null (NaN and inf too)."""
    c = _col(c)
    d = F.when(F.trim(c).rlike(DECIMAL), c.try_cast("double"))
    # A number too large for a double is read as infinite.
    return F.when(F.abs(d) != F.lit(float("inf")), d)


def json_object(body: Column | str, keys: T.StructType) -> Column:
    """The keys of a text that is one JSON object and nothing else, else null.

    JSON parsers stop where the first value ends, whatever follows. So the text is read as the
    first item of a list whose second one is known, and both must arrive.
    """
    items = T.ArrayType(T.StructType([*keys.fields, T.StructField(_END, T.BooleanType())]))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), _col(body), F.lit(f',{{"{_END}":true}}]')), items, strict)
    return F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1))[_END], F.get(parsed, F.lit(0)))


def hour_of(ts: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to its hour without passing through a zoned type."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock time."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))


def from_epoch_micros(micros: Column | str) -> Column:
    """The wall-clock time that :func:`epoch_micros` turned into a number."""
    return F.timestamp_add("MICROSECOND", _col(micros), F.expr(_EPOCH))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, fraction kept."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def ts_literal(value: str | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal built from ISO text, so no zone conversion applies."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def node_id(kind: str, natural_id: Column | str) -> Column:
    """Namespaced node id ``<kind>:<natural id>``; null when the natural id is null."""
    return F.concat(F.lit(f"{kind}:"), _col(natural_id))


def edge_id(source: Column | str, relationship: Column | str, target: Column | str) -> Column:
    """Lower-case hex MD5 of ``source|relationship|target`` (UTF-8)."""
    return F.md5(F.concat_ws("|", _col(source), _col(relationship), _col(target)))
