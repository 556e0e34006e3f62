"""Command line: run the weekly job and publish it to the outbox.

    spark-submit --py-files tillbook.zip -m tillbook weekly --data DIR --outbox PATH [--as-of YYYY-MM-DD]
    python -m tillbook weekly --data DIR --outbox PATH

``--as-of`` defaults to today in the shops' time zone; the week covers the
seven local days ending on it. ``backfill`` stores the weekly KPIs of every
Monday in a range, one partition per date.
"""

from __future__ import annotations

import argparse
import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from tillbook.config import DEFAULT_CONFIG
from tillbook.plans import history, weekly
from tillbook.sources.tables import load_inputs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillbook")
    sub = parser.add_subparsers(dest="command", required=True)
    week = sub.add_parser("weekly", help="compute and publish the week ending --as-of")
    week.add_argument("--data", required=True, help="folder with the four input tables as Parquet")
    week.add_argument("--outbox", required=True, help="outbox table path (partitioned by as_of)")
    week.add_argument("--as-of", type=dt.date.fromisoformat)
    back = sub.add_parser("backfill", help="weekly KPIs for every Monday from --first to --last")
    back.add_argument("--data", required=True)
    back.add_argument("--target", required=True, help="table path (partitioned by as_of)")
    back.add_argument("--first", required=True, type=dt.date.fromisoformat)
    back.add_argument("--last", required=True, type=dt.date.fromisoformat)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillbook-{args.command}").getOrCreate()
    inputs = load_inputs(spark, args.data)
    if args.command == "weekly":
        as_of = args.as_of or dt.datetime.now(ZoneInfo(DEFAULT_CONFIG.tz)).date()
        weekly.run_weekly(inputs, args.outbox, DEFAULT_CONFIG.with_as_of(as_of))
    else:
        rows = history.kpi_history(inputs, args.first, args.last, DEFAULT_CONFIG)
        weekly.write_partitions(rows, args.target)


if __name__ == "__main__":
    main()
