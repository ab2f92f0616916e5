"""Command line: run the plant pipeline on landed files into a warehouse folder.

    python -m millrace --landed /landing/plant_events.parquet --warehouse /warehouse/plant
    python -m millrace --jsonl '/landing/*.jsonl' --warehouse /warehouse/plant --per-file

Ingest, then the hourly refresh, then the graph refresh; ``--per-file`` refreshes
after every landed file. Counts per landed file and five sample rejects are
printed; any error stops the run with a non-zero exit.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from millrace.plans import full_run, jobs
from millrace.plans.warehouse import Warehouse
from millrace.session import build_session
from millrace.sources.readers import read_jsonl_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__.splitlines()[0])
    src = parser.add_mutually_exclusive_group(required=True)
    src.add_argument("--landed", help="Parquet table of landed rows (feed_file, line_no and the event keys as text)")
    src.add_argument("--jsonl", help="JSONL files, one event per line")
    parser.add_argument("--warehouse", required=True, help="folder of the stored tables")
    parser.add_argument("--per-file", action="store_true", help="refresh rollup and graph after every landed file")
    parser.add_argument("--files-per-batch", type=int, default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.landed:
        from millrace import schemas as S

        feed = spark.read.schema(S.LANDED_FEED).parquet(args.landed)
    else:
        raw = read_jsonl_files(spark, args.jsonl)
        feed = raw.withColumn("line_no", F.monotonically_increasing_id()).drop("corrupt_record")
    wh = Warehouse(spark, args.warehouse)
    if args.per_file:
        full_run.full_run(wh, feed, files_per_batch=args.files_per_batch)
        print("full run done")
        return
    reports = jobs.run_pipeline(wh, feed)
    for report in reports:
        report.summary.orderBy("feed_file").show(truncate=False)
        print("sample rejects:")
        report.sample_rejects.show(truncate=False)
    print(f"stored events: {wh.events.read().count()}, dead letters: {wh.dead_letters().count()}")


if __name__ == "__main__":
    main()
