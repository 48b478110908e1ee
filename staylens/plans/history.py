"""A history table of each day's couples top three, stored by day.

The table is Parquet partitioned by ``day``.  Every run uses dynamic partition
overwrite: new files are written aside and replace their days at commit, and days
that no longer have a ranking are emptied last.  A run that fails while it writes
leaves the table as before; one stopped during the commit has replaced some of its
days.  Either can simply be rerun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.segments import daily_couples_top_hotels
from staylens.schema import HOTEL_KEY
from staylens.session import path_exists

HISTORY_COLUMNS = ["day", "place", *HOTEL_KEY, "popularity"]
HISTORY_SCHEMA = "day date, place int, " + ", ".join(f"{c} int" for c in HOTEL_KEY) + ", popularity bigint"


def _on_days(days: Iterable[dt.date]) -> Column:
    # One time range per day, so the filter can reach the Parquet scan.
    ranges = [
        (F.col("date_time") >= F.lit(dt.datetime.combine(d, dt.time()))) &
        (F.col("date_time") < F.lit(dt.datetime.combine(d + dt.timedelta(days=1), dt.time())))
        for d in days
    ]
    return reduce(lambda a, b: a | b, ranges)


def update_daily_couples_history(
    log: DataFrame, history_path: str, days: Iterable[dt.date] | None = None, k: int = 3
) -> None:
    """Recompute the given days (all days when ``None``) and replace exactly those in the history.

    A full run also empties the days that the log no longer holds.  A run over
    chosen days empties those of them without couples searches; every other
    day stays as it was.
    """
    spark = log.sparkSession
    if days is None:
        # One row per calendar day.
        stored = read_daily_couples_history(spark, history_path) if path_exists(spark, history_path) else None
        days = {r["day"] for r in stored.select("day").distinct().collect()} if stored else set()
    else:
        days = set(days)
        if not days:
            return
        log = log.filter(_on_days(sorted(days)))
    held = daily_couples_top_hotels(log, k).select(*HISTORY_COLUMNS).persist()
    try:
        held.write.mode("overwrite").partitionBy("day").option("partitionOverwriteMode", "dynamic").parquet(history_path)
        present = {r["day"] for r in held.select("day").distinct().collect()}
        empty = held.limit(0).drop("day")
        for day in sorted(days - present - {None}):
            empty.write.mode("overwrite").parquet(f"{history_path}/day={day.isoformat()}")
    finally:
        held.unpersist()


def read_daily_couples_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The history table with columns in their documented order."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_path).select(*HISTORY_COLUMNS)
