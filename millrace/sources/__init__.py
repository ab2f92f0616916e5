"""Readers for the landed feed and the stored tables, and the table sinks."""

from millrace.sources.readers import (
    read_edges,
    read_feed_lines,
    read_landed_feed,
    read_rollup,
    scan_jsonl_lines,
    table_path,
)

__all__ = [
    "read_edges",
    "read_feed_lines",
    "read_landed_feed",
    "read_rollup",
    "scan_jsonl_lines",
    "table_path",
]
