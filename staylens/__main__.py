"""Command-line launcher for the path-to-path jobs.

    spark-submit --py-files staylens.zip -m staylens couples-job IN OUT
    python -m staylens families-job /data/search_log.parquet /out/families

Each job reads its input location, writes its output location (which must not
exist, except for ``refresh-publish`` and ``daily-history``, which replace) and
prints its result.  A rejected input exits with status 2 and the per-column
problem counts.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from staylens.errors import InvalidInputError, UnsafeLocationError
from staylens.plans import history, jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staylens", description="hotel-search log jobs on Spark")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, *extra: str) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("input")
        for arg in extra:
            p.add_argument(arg)
        return p

    couples_job = job("couples-job", "CSV text log -> top hotels among couples", "output")
    couples_job.add_argument("--k", type=int, default=3)
    domestic_job = job("domestic-job", "CSV log with inferred types -> top domestic-booking country", "output")
    job("families-job", "typed Parquet log -> top unbooked family hotels", "output").add_argument("--k", type=int, default=3)
    job("families-loose-job", "loosely typed Parquet log -> top unbooked family hotels", "output")
    job("export", "Parquet table -> headerless CSV", "output").add_argument("--parallel", action="store_true")
    refresh_job = job("refresh-publish", "rerun the couples job, then publish its rows", "output", "target")
    for csv_job in (couples_job, domestic_job, refresh_job):
        csv_job.add_argument(
            "--single-line", action="store_true", help="no value spans lines, so large files can be split among tasks"
        )
    history_job = job("daily-history", "update the daily couples history table", "history")
    history_job.add_argument("--days", nargs="*", help="days to recompute (YYYY-MM-DD); all days when omitted")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"staylens {args.job}").getOrCreate()
    try:
        if args.job == "couples-job":
            jobs.couples_top_hotels_job(spark, args.input, args.output, k=args.k, multi_line=not args.single_line)
        elif args.job == "domestic-job":
            jobs.domestic_top_country_job(spark, args.input, args.output, multi_line=not args.single_line)
        elif args.job == "families-job":
            jobs.families_unbooked_top_hotels_job(spark, args.input, args.output, k=args.k)
        elif args.job == "families-loose-job":
            jobs.families_unbooked_loose_job(spark, args.input, args.output)
        elif args.job == "export":
            jobs.export_table_csv(spark, args.input, args.output, single_file=not args.parallel)
        elif args.job == "refresh-publish":
            jobs.refresh_and_publish(spark, args.input, args.output, args.target, multi_line=not args.single_line)
        elif args.job == "daily-history":
            days = [dt.date.fromisoformat(d) for d in args.days] if args.days else None
            history.update_daily_couples_history(spark.read.parquet(args.input), args.history, days=days)
    except (InvalidInputError, UnsafeLocationError, FileExistsError) as err:
        print(f"staylens {args.job}: {err}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
