"""millrace: plant telemetry ETL and analytics on Spark.

The package ingests a landed feed of machine signals, machine metadata and
maintenance work orders, quarantines bad rows with their reasons, keeps the
latest valid copy of every event, maintains an hourly rollup that absorbs late
arrivals, derives a typed context graph of the plant, and answers operational
questions over those tables. Everything is written with DataFrame operations so
that Spark plans, partitions and shuffles the work.

Layout:

- ``functions``: column expressions (lenient parsing, node and edge ids, hours).
- ``sources``: readers for the landed feed and stored tables, and the sinks
  (append, keyed upsert, date-partitioned event store, commit log).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: jobs and named queries over a folder of tables.
- ``streaming``: Structured Streaming versions of the ingest and monitors.
"""

__version__ = "0.1.0"
