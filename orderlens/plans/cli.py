"""Command line for the scheduled jobs.

Examples (on a cluster, submit ``orderlens/plans/cli.py`` with the package
in ``--py-files``)::

    python -m orderlens.plans.cli load-raw --raw s3://shop/raw --database raw
    python -m orderlens.plans.cli loyalty-reports --raw s3://shop/raw --database reports
    python -m orderlens.plans.cli delivery-reports --raw s3://shop/raw --database reports
    python -m orderlens.plans.cli report courier_scorecard --raw s3://shop/raw --database reports
    python -m orderlens.plans.cli stream streaming_units_by_hour --raw s3://shop/incoming

Every command prints what it wrote, one ``name rows`` line per table.
"""

from __future__ import annotations

import argparse
import sys

from orderlens.plans import jobs, reports
from orderlens.plans.session import build_session
from orderlens.sources import save_table
from orderlens.streaming import live

STREAMS = {
    "incremental_clean_order_lines": live.incremental_clean_order_lines,
    "incremental_clean_deliveries": live.incremental_clean_deliveries,
    "streaming_units_by_hour": live.streaming_units_by_hour,
    "streaming_hourly_order_windows": live.streaming_hourly_order_windows,
    "streaming_deliveries_per_courier": live.streaming_deliveries_per_courier,
    "streaming_courier_success_rate": live.streaming_courier_success_rate,
    "streaming_customer_spend": live.streaming_customer_spend,
    "streaming_loyalty_points": live.streaming_loyalty_points,
    "streaming_pickup_waits": live.streaming_pickup_waits,
    "streaming_overdue_pickups": live.streaming_overdue_pickups,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load-raw", "loyalty-reports", "delivery-reports", "merge-deliveries"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--raw", required=True, help="folder holding <table>.parquet raw tables")
        cmd.add_argument("--database", help="catalog database to write into")
    report = sub.add_parser("report", help="run one report and write it as a table")
    report.add_argument("name")
    report.add_argument("--raw", required=True)
    report.add_argument("--database", default=jobs.REPORTS_DATABASE)
    stream = sub.add_parser("stream", help="process every arrived file of a streaming job")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--raw", required=True)
    stream.add_argument("--root", help="checkpoint and output folder (default: spark.checkpoint.dir)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "load-raw":
        result = jobs.load_raw_tables(spark, args.raw, args.database or jobs.RAW_DATABASE)
    elif args.command == "loyalty-reports":
        result = jobs.run_loyalty_reports(spark, args.raw, args.database or jobs.REPORTS_DATABASE)
    elif args.command == "delivery-reports":
        result = jobs.run_delivery_reports(spark, args.raw, args.database or jobs.REPORTS_DATABASE)
    elif args.command == "merge-deliveries":
        table = jobs.merge_deliveries(spark, args.raw, args.database or jobs.CLEAN_DATABASE)
        result = spark.createDataFrame([("current_deliveries", table.count())], "report string, rows bigint")
    elif args.command == "report":
        build = getattr(reports, args.name, None)
        if build is None:
            raise SystemExit(f"unknown report {args.name}")
        table = save_table(build(spark, args.raw), args.database, args.name)
        result = spark.createDataFrame([(args.name, spark.table(table).count())], "report string, rows bigint")
    else:
        out = STREAMS[args.name](spark, args.raw, root=args.root)
        result = spark.createDataFrame([(args.name, out.count())], "report string, rows bigint")
    for row in result.collect():
        print(row[0], row[1])
    return 0


if __name__ == "__main__":
    sys.exit(main())
