"""Column expressions shared by the operators."""

from millrace.functions.columns import (
    blank_to_null,
    edge_id,
    epoch_micros,
    finite_double,
    from_epoch_micros,
    hour_of,
    json_object,
    lenient_timestamp,
    node_id,
    seconds_between,
    ts_literal,
)

__all__ = [
    "blank_to_null",
    "edge_id",
    "epoch_micros",
    "finite_double",
    "from_epoch_micros",
    "hour_of",
    "json_object",
    "lenient_timestamp",
    "node_id",
    "seconds_between",
    "ts_literal",
]
