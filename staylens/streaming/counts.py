"""Running counts and rankings over an arriving log.

Per-key counts use complete output mode: the state holds one count per key
(hotels or countries, a bounded set) and every micro-batch hands the whole
current result to ``foreachBatch``, which overwrites the output table.
Replaying a batch after a restart rewrites the same content, so the table is
exactly-once.

Daily popularity records each micro-batch's counts per (day of event time,
hotel) in a changelog and adds them up when read; every row counts, however late
it arrives.  Beside it, each day's counts are reported once, as soon as no
row of the allowed lateness can change them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staylens.functions import predicates as P
from staylens.operators.ranking import top_k
from staylens.schema import HOTEL_KEY
from staylens.streaming.kept import keep_rows, kept_rows, latest_time, report, start_batches

DAILY_HOTEL_POPULARITY_SQL = f"""
SELECT CAST(date_time AS DATE) AS day, {", ".join(HOTEL_KEY)}, COUNT(*) AS popularity
FROM search_log GROUP BY ALL
"""


def running_counts(events: DataFrame, keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """A streaming count of rows per key (``popularity``)."""
    if where is not None:
        events = events.filter(where)
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("popularity"))


def _start(
    counts: DataFrame, write_batch, checkpoint: str, output_mode: str, available_now: bool
) -> StreamingQuery:
    writer = counts.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def maintain_counts(
    events: DataFrame,
    keys: Sequence[str],
    where: Column | None,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the per-key counts of ``events`` in the Parquet table at ``output``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return _start(running_counts(events, keys, where), write_batch, checkpoint, "complete", available_now)


def maintain_couples_hotel_counts(events: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Couples' searches per hotel, kept up to date in ``output``."""
    return maintain_counts(events, HOTEL_KEY, P.couples(), output, checkpoint, available_now)


def maintain_domestic_country_counts(
    events: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Domestic bookings per hotel country, kept up to date in ``output``."""
    return maintain_counts(events, ["hotel_country"], P.domestic_booking(), output, checkpoint, available_now)


def maintain_families_unbooked_top_hotels(
    events: DataFrame, counts_output: str, top_output: str, checkpoint: str, k: int = 3, available_now: bool = True
) -> StreamingQuery:
    """Unbooked family searches per hotel in ``counts_output``; the current top ``k`` in ``top_output``.

    The top ``k`` is republished after every micro-batch from the batch's
    complete counts, ties by ascending hotel key.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist()
        try:
            held.write.mode("overwrite").parquet(counts_output)
            top_k(held, HOTEL_KEY, k).coalesce(1).write.mode("overwrite").parquet(top_output)
        finally:
            held.unpersist()

    counts = running_counts(events, HOTEL_KEY, P.families_unbooked())
    return _start(counts, write_batch, checkpoint, "complete", available_now)


def maintain_daily_hotel_popularity(
    events: DataFrame, changelog: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Events per (day of ``date_time``, hotel) as the log streams in, whatever the arrival order.

    Each batch adds its own counts to the changelog at ``changelog``, so a row
    counts toward its own day however late it arrives, and the sum equals the
    batch count of everything read.  The counts lie under a partition named
    after the batch id, written with overwrite, so a batch replayed after a
    restart replaces its own output.
    """
    days = events.select(F.to_date("date_time").alias("day"), *HOTEL_KEY)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        report(running_counts(batch, ["day", *HOTEL_KEY]), changelog, batch_id)

    return start_batches(days, write_batch, checkpoint, available_now)


DAILY_POPULARITY_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType(), True)]
    + [T.StructField(c, T.IntegerType(), True) for c in HOTEL_KEY]
    + [T.StructField("popularity", T.LongType(), True)]
)


def current_daily_hotel_popularity(spark: SparkSession, changelog: str) -> DataFrame:
    """Every (day, hotel) counted so far, with its counts in the changelog added up."""
    added = spark.read.schema(DAILY_POPULARITY_SCHEMA).parquet(changelog)
    return added.groupBy("day", *HOTEL_KEY).agg(F.sum("popularity").alias("popularity"))


FINAL_DAILY_HOTEL_POPULARITY_SQL = f"""
SELECT CAST(date_time AS DATE) AS day, {", ".join(HOTEL_KEY)}, COUNT(*) AS popularity
FROM search_log
WHERE CAST(date_time AS DATE) + INTERVAL 31 DAY <= (SELECT MAX(date_time) FROM search_log)
GROUP BY ALL
"""


OPEN_DAYS_SCHEMA = T.StructType([*DAILY_POPULARITY_SCHEMA, T.StructField("latest", T.TimestampNTZType())])


def report_final_days(events: DataFrame, output: str, checkpoint: str, available_now: bool = True, late_days: int = 30) -> StreamingQuery:
    """Append each day's events per hotel to the Parquet table at ``output``, once, also across restarts.

    A day is final when it ended ``late_days`` before the latest time seen.  It
    is forgotten then, so only the open days' counts are kept.  A row that comes
    later than allowed is left out here; the running counts have it.
    """
    rows = events.select(F.to_date("date_time").alias("day"), *HOTEL_KEY, F.lit(1).cast("long").alias("popularity"), F.col("date_time").alias("latest"))

    def last_final_day(counts: DataFrame) -> Column:
        return F.date_sub(F.to_date(latest_time(counts, "latest")), late_days + 1)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        before = kept_rows(batch.sparkSession, checkpoint, batch_id - 1, OPEN_DAYS_SCHEMA)
        reported = last_final_day(before)
        seen = before.unionByName(batch).filter(reported.isNull() | (F.col("day") > reported))
        counts = seen.groupBy("day", *HOTEL_KEY).agg(F.sum("popularity").alias("popularity"), F.max("latest").alias("latest"))
        keep_rows(counts, checkpoint, batch_id)
        counted = kept_rows(batch.sparkSession, checkpoint, batch_id, OPEN_DAYS_SCHEMA)
        report(counted.filter(F.col("day") <= last_final_day(counted)).drop("latest"), output, batch_id)

    return start_batches(rows.dropna(subset=["day"]), write_batch, checkpoint, available_now)
