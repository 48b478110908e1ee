"""Searches that led to no booking, reported once their user has stayed away, while the log streams in.

One row is kept per user and open spell of searches.  A spell closes when the
latest time seen, less the days that rows may be late, has passed its last
search by the quiet days.  No later row can belong to it then, so it is
reported whole and once, and forgotten with the next batch.  A restart from the
checkpoint neither loses nor repeats a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.predicates import booked
from staylens.schema import HOTEL_KEY
from staylens.streaming.kept import keep_rows_and_latest, kept_latest, kept_rows, report, start_batches

ABANDONED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("first_search", T.TimestampNTZType()),
        T.StructField("last_search", T.TimestampNTZType()),
        T.StructField("searches", T.LongType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in HOTEL_KEY]
)

ABANDONED_SEARCHES_SQL = f"""
WITH marked AS (
  SELECT *, CASE WHEN date_time <= LAG(date_time) OVER w + INTERVAL 168 HOUR THEN 0 ELSE 1 END AS fresh
  FROM search_log WINDOW w AS (PARTITION BY user_id ORDER BY date_time)),
numbered AS (SELECT *, SUM(fresh) OVER (PARTITION BY user_id ORDER BY date_time) AS spell FROM marked),
spells AS (
  SELECT user_id, MIN(date_time) AS first_search, MAX(date_time) AS last_search, COUNT(*) AS searches
  FROM numbered GROUP BY user_id, spell HAVING COUNT(*) FILTER (WHERE is_booking = 1) = 0)
SELECT user_id, first_search, last_search, searches, hotel_continent, hotel_country, hotel_market
FROM (
  SELECT s.*, {", ".join(HOTEL_KEY)},
         ROW_NUMBER() OVER (PARTITION BY s.user_id, first_search ORDER BY {", ".join(HOTEL_KEY)}) AS place
  FROM spells s JOIN search_log l ON l.user_id = s.user_id AND l.date_time = s.last_search)
WHERE place = 1 AND last_search < (SELECT MAX(date_time) FROM search_log) - INTERVAL 888 HOUR
"""


SPELL_SCHEMA = T.StructType([*ABANDONED_SCHEMA, T.StructField("booked", T.BooleanType())])


def _spells(parts: DataFrame, *keys: str) -> DataFrame:
    """One spell per key from its parts, with the hotel searched last; of several at that time, the smallest by key."""
    last = F.max(F.struct("last_search", *[(-F.col(c)).alias(c) for c in HOTEL_KEY])).alias("last")
    spells = parts.groupBy(*keys).agg(F.min("first_search").alias("first_search"), last, F.sum("searches").alias("searches"), F.max("booked").alias("booked"))
    hotel = [(-F.col("last")[c]).alias(c) for c in HOTEL_KEY]
    return spells.select("user_id", "first_search", F.col("last.last_search").alias("last_search"), "searches", *hotel, "booked")


def search_spells(events: DataFrame, earlier: DataFrame, quiet_days: int = 7) -> DataFrame:
    """The spells of ``events``, joined with the ``earlier`` ones they continue; a pause of more than ``quiet_days`` ends a spell."""
    single = events.select(
        "user_id",
        F.col("date_time").alias("first_search"),
        F.col("date_time").alias("last_search"),
        F.lit(1).cast("long").alias("searches"),
        *HOTEL_KEY,
        F.coalesce(booked(), F.lit(False)).alias("booked"),
    )
    # Searches of one day belong together, which leaves few rows to put in order even for the busiest user.
    days = _spells(single.withColumn("day", F.to_date("first_search")), "user_id", "day")
    in_order = Window.partitionBy("user_id").orderBy("first_search")
    so_far = F.max("last_search").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    goes_on = F.col("first_search") <= so_far + F.expr(f"INTERVAL {24 * quiet_days} HOURS")
    marked = days.unionByName(earlier).withColumn("fresh", F.when(goes_on, 0).otherwise(1))
    numbered = marked.withColumn("spell", F.sum("fresh").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return _spells(numbered, "user_id", "spell")


def report_abandoned_searches(
    events: DataFrame, output: str, checkpoint: str, available_now: bool = True, quiet_days: int = 7, late_days: int = 30
) -> StreamingQuery:
    """Append each abandoned spell to the Parquet table at ``output`` as soon as it is due.

    A row whose spell would have been due before it came is left out.
    """
    rows = events.select("user_id", "date_time", *HOTEL_KEY, "is_booking").dropna(subset=["date_time"])

    wait = F.expr(f"INTERVAL {24 * (quiet_days + late_days)} HOURS")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        before = kept_rows(batch.sparkSession, checkpoint, batch_id - 1, SPELL_SCHEMA)
        reported = kept_latest(before, "last_search", checkpoint, batch_id - 1) - wait
        on_time = batch.filter(reported.isNull() | (F.col("date_time") >= reported))
        spells = search_spells(on_time, before.filter(F.col("last_search") >= reported), quiet_days)
        due_before = keep_rows_and_latest(spells, "last_search", checkpoint, batch_id) - wait
        kept = kept_rows(batch.sparkSession, checkpoint, batch_id, SPELL_SCHEMA)
        due = kept.filter((F.col("last_search") < due_before) & ~F.col("booked"))
        report(due.select(*ABANDONED_SCHEMA.names), output, batch_id)

    return start_batches(rows, write_batch, checkpoint, available_now)
