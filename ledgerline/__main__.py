"""Command line: run one job over a data folder and write its result.

    python -m ledgerline list
    python -m ledgerline run sales_rule_totals /data/sales /out/totals [--format parquet|csv|json]
    python -m ledgerline pivot /data/sales/sales_feed.parquet /out/pivot /out/pivot_quarantine
    python -m ledgerline totals /data/sales/sales_feed.parquet /data/sales/rule_catalog.parquet /out/totals /out/totals_quarantine --rule-set sales
    python -m ledgerline measures /landing/sales/*.csv /out/measures /out/measures_quarantine --text
    python -m ledgerline export /data/sales/order_cells.parquet /out/dump
    python -m ledgerline stream order_upsert /landing/sales_feed/ /state/orders --every "1 minute"

`--text` reads headerless text files, one record per line, instead of a feed table; it needs
spark.checkpoint.dir, the folder that the driver and all executors share. Submit with spark-submit on a cluster; with no master configured it runs locally.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sinks.files import write_csv


def _writable(df):
    """CSV and JSON cannot hold every type: encode maps and arrays as JSON text
    and bytes as hex for CSV."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.lower(F.hex(F.col(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _feed(spark, args):
    from ledgerline.schema import FEED_SCHEMA
    from ledgerline.streaming.jobs import read_stream

    return read_stream(spark, args.source, FEED_SCHEMA)


def _rule_totals(spark, args):
    from ledgerline.operators.rules import load_rule_set
    from ledgerline.sources.tables import read_catalog
    from ledgerline.streaming import jobs

    if not args.catalog:
        raise SystemExit("--catalog is required for rule_totals")
    rules = load_rule_set(read_catalog(spark, args.catalog), args.rule_set).rules
    return jobs.rule_totals_plan(_feed(spark, args), rules)


def _cells(spark, args):
    from ledgerline.schema import CELLS_SCHEMA
    from ledgerline.streaming import jobs

    return jobs.cells_latest_plan(jobs.read_stream(spark, args.source, CELLS_SCHEMA))


def _plan(name):
    def build(spark, args):
        from ledgerline.streaming import jobs

        return getattr(jobs, name)(_feed(spark, args))
    return build


# streaming jobs by name: each builds a plan from the source folder
STREAMS = {
    "parse_quarantine": _plan("parse_quarantine_plan"),
    "order_upsert": _plan("order_upsert_plan"),
    "amount_by_year": _plan("amount_by_year_plan"),
    "item_pivot": _plan("item_pivot_plan"),
    "hourly_amounts": _plan("hourly_plan"),
    "late_alerts": _plan("late_alerts_plan"),
    "file_audit": _plan("file_audit_plan"),
    "rule_totals": _rule_totals,
    "cells_latest": _cells,
}


def main(argv: list[str] | None = None) -> int:
    from ledgerline.jobs import JOBS

    p = argparse.ArgumentParser(prog="python -m ledgerline")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None)
    totals = sub.add_parser("totals", help="records above the threshold with the totals of a rule set")
    totals.add_argument("feed_path")
    totals.add_argument("catalog_path")
    totals.add_argument("--rule-set", default="sales")
    pivot = sub.add_parser("pivot", help="item pivot CSV with amount history under pre-data")
    measures = sub.add_parser("measures", help="measures of each record beside those of the one before, as CSV")
    for job in (pivot, measures):
        job.add_argument("feed_path")
        job.add_argument("--country", default="India")
        job.add_argument("--all-countries", action="store_true", help="take every country")
    for job in (totals, pivot, measures):
        job.add_argument("output")
        job.add_argument("quarantine", help="folder for the lines left out")
        job.add_argument("--text", action="store_true", help="feed_path holds headerless text files")
        job.add_argument("--master", default=None)
    export = sub.add_parser("export", help="dump the cell store as text lines")
    export.add_argument("cells_path")
    export.add_argument("output")
    export.add_argument("--master", default=None)
    stream = sub.add_parser("stream", help="run a streaming job on a landing folder")
    stream.add_argument("plan", choices=sorted(STREAMS))
    stream.add_argument("source", help="folder or glob of arriving Parquet files")
    stream.add_argument("root", help="folder for the job's tables and checkpoint")
    stream.add_argument("--catalog", help="rule catalog path (rule_totals only)")
    stream.add_argument("--rule-set", default="sales")
    stream.add_argument("--every", default=None, help='trigger interval, e.g. "1 minute"')
    stream.add_argument("--available-now", action="store_true", help="consume what is there, then stop")
    stream.add_argument("--master", default=None)
    args = p.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(sorted(JOBS)))
        return 0

    from ledgerline.session import build_session

    spark = build_session(args.master)
    try:
        if args.cmd == "run":
            df = JOBS[args.job](spark, args.data_dir)
            if args.format == "parquet":
                df.write.parquet(args.output)
            elif args.format == "csv":
                write_csv(_writable(df), args.output)
            else:
                df.write.json(args.output)
        elif args.cmd in ("totals", "pivot", "measures"):
            from ledgerline.plans import rules, sales
            from ledgerline.sources.tables import store_sales_text

            feed_path = store_sales_text(spark, args.feed_path) if args.text else args.feed_path
            if args.cmd == "totals":
                rules.run_rule_totals_job(spark, feed_path, args.catalog_path, args.rule_set, args.output, args.quarantine)
            else:
                job = sales.run_pivot_job if args.cmd == "pivot" else sales.run_measure_history_job
                job(spark, feed_path, args.output, args.quarantine, None if args.all_countries else args.country)
        elif args.cmd == "stream":
            from ledgerline.streaming import jobs as streaming

            plan = STREAMS[args.plan](spark, args)
            query = streaming.start_plan(plan, args.root, available_now=args.available_now,
                                         processing_time=args.every, name=args.plan)
            query.awaitTermination()
        elif args.cmd == "export":
            from ledgerline.plans.wide_column import run_export_job

            run_export_job(spark, args.cells_path, args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
