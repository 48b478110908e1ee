"""How many users were active over any range of days, from one stored summary per day.

A summary is a HyperLogLog sketch of the day's users.  Sketches can be merged,
also if they overlap, so a range needs only two of them: those of the longest
power of two of days from each of its ends.  These are merged step by step from
shorter ones.  The work depends on the number of days, not on the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def store_daily_users(log: DataFrame, location: str, precision: int = 12) -> None:
    """Write one summary per day of ``date_time``; an error of about 1.04 / sqrt(2 ** precision) is to be expected."""
    day = F.to_date("date_time").alias("day")
    log.groupBy(day).agg(F.hll_sketch_agg("user_id", precision).alias("users")).filter("day IS NOT NULL").write.parquet(location)


def _merged(one: Column, other: Column) -> Column:
    return F.coalesce(F.hll_union(one, other), one, other)


def active_users(spark: SparkSession, location: str, lengths: Sequence[int] = (1, 7, 30, 365)) -> DataFrame:
    """For each day with a summary, the estimated users of the ranges of ``lengths`` days that end on it."""
    stored = spark.read.parquet(location)
    ends = stored.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("day")).join(stored.withColumn("held", F.lit(True)), "day", "left")
    in_order = Window.orderBy("day")  # one row per day of the calendar
    levels = max(lengths).bit_length()
    spans = days.withColumnRenamed("users", "span_0")
    for level in range(1, levels):
        half = f"span_{level - 1}"
        spans = spans.withColumn(f"span_{level}", _merged(F.col(half), F.lag(half, 1 << level - 1).over(in_order)))
    ranges = spans
    for length in lengths:
        widest = length.bit_length() - 1
        span = F.col(f"span_{widest}")
        rest = length - (1 << widest)
        ranges = ranges.withColumn(f"range_{length}", _merged(span, F.lag(span, rest).over(in_order)) if rest else span)
    answers = F.array(*[F.struct(F.lit(n).alias("days"), F.hll_sketch_estimate(f"range_{n}").alias("users")) for n in lengths])
    return ranges.filter("held").select(F.col("day").alias("last_day"), F.inline(answers))
