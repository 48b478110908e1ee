"""Bookings joined with the searches that led to them, while both stream in.

Rows are kept from batch to batch until no partner can come any more.  That is
known from the latest time seen: rows arrive at most ``late_days`` after it,
and a search counts for ``reach_days``.  So a window of the log is kept,
however long the stream runs.  Rows that come later than allowed may miss
partners.  A restart from the checkpoint neither loses nor repeats a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.predicates import booked
from staylens.schema import HOTEL_KEY
from staylens.streaming.kept import keep_rows, kept_rows, latest_time, report, start_batches

MATCH_SCHEMA = T.StructType(
    [T.StructField(name, T.IntegerType()) for name in ("user_id", *HOTEL_KEY)]
    + [T.StructField(name, T.TimestampNTZType()) for name in ("search_time", "booking_time")]
    + [T.StructField("search_channel", T.IntegerType())]
)

BOOKING_SEARCH_MATCHES_SQL = f"""
SELECT b.user_id, {", ".join(f"b.{c}" for c in HOTEL_KEY)}, s.date_time AS search_time, b.date_time AS booking_time, s.channel AS search_channel
FROM search_log b JOIN search_log s ON {" AND ".join(f"b.{c} = s.{c}" for c in ("user_id", *HOTEL_KEY))}
 AND s.date_time BETWEEN b.date_time - INTERVAL 720 HOUR AND b.date_time
WHERE b.is_booking = 1 AND s.is_booking <> 1
"""


KEYS = ["user_id", *HOTEL_KEY]

KEPT_SCHEMA = T.StructType(
    [T.StructField(name, T.IntegerType()) for name in KEYS]
    + [T.StructField("date_time", T.TimestampNTZType()), T.StructField("channel", T.IntegerType()), T.StructField("booked", T.BooleanType())]
)


def booking_search_matches(bookings: DataFrame, searches: DataFrame, reach_days: int = 30) -> DataFrame:
    """Each booking with each search by the same user for the same hotel up to ``reach_days`` before it.

    Both also meet by period, a booking in its own and the one before, so that
    a user with a long history at one hotel isn't compared with all of it.
    """
    period = F.floor(F.unix_date(F.to_date("date_time")) / reach_days)
    booked_rows = bookings.select(*KEYS, F.col("date_time").alias("booking_time"), F.explode(F.array(period, period - 1)).alias("period"))
    searched_rows = searches.select(*KEYS, F.col("date_time").alias("search_time"), F.col("channel").alias("search_channel"), period.alias("period"))
    within = F.expr(f"search_time <= booking_time AND search_time >= booking_time - INTERVAL {24 * reach_days} HOURS")
    return booked_rows.join(searched_rows, [*KEYS, "period"]).filter(within).select(*MATCH_SCHEMA.names)


def maintain_booking_search_matches(
    events: DataFrame, output: str, checkpoint: str, available_now: bool = True, reach_days: int = 30, late_days: int = 30
) -> StreamingQuery:
    """Append the matches to the Parquet table at ``output`` as soon as both rows are there."""
    rows = events.select(*KEYS, "date_time", "channel", booked().alias("booked")).dropna(subset=[*KEYS, "date_time", "booked"])

    def write_batch(new: DataFrame, batch_id: int) -> None:
        old = kept_rows(new.sparkSession, checkpoint, batch_id - 1, KEPT_SCHEMA)
        seen = old.unionByName(new)
        found = booking_search_matches(new.filter("booked"), seen.filter("NOT booked"), reach_days)
        found_late = booking_search_matches(old.filter("booked"), new.filter("NOT booked"), reach_days)
        report(found.unionByName(found_late), output, batch_id)
        # The earliest row still to come is late_days old: a booking waits for it, a search for a booking after it.
        earliest = latest_time(seen) - F.expr(f"INTERVAL {24 * late_days} HOURS")
        oldest_search = earliest - F.expr(f"INTERVAL {24 * reach_days} HOURS")
        useful = F.col("date_time") >= F.when(F.col("booked"), earliest).otherwise(oldest_search)
        keep_rows(seen.filter(useful), checkpoint, batch_id)

    return start_batches(rows, write_batch, checkpoint, available_now)
