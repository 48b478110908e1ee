"""Streams that keep rows from one batch to the next in a table beside their progress.

Each batch is an ordinary Spark job over the new rows and the kept ones, so it
sorts and spills like any other, and its cost follows the rows, not the number
of shuffle partitions.  Two tables take turns: a batch reads the one its
predecessor wrote and replaces the other.  A batch repeated after a restart
therefore finds what it found before, and it replaces its own report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staylens.session import path_exists


def start_batches(events: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Hand each batch of ``events`` to ``write_batch``, with its number."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Streams switch this off for their own plans; the jobs of a batch need no fixed number of partitions.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        write_batch(batch, batch_id)

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def kept_rows(spark: SparkSession, checkpoint: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The rows that batch ``batch_id`` kept; none before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{checkpoint}/kept/{batch_id % 2}")


def keep_rows(rows: DataFrame, checkpoint: str, batch_id: int) -> None:
    """Keep ``rows`` for the batch after ``batch_id``."""
    rows.write.mode("overwrite").parquet(f"{checkpoint}/kept/{batch_id % 2}")


def report(rows: DataFrame, output: str, batch_id: int) -> None:
    """Add the batch's rows to the Parquet table at ``output``."""
    rows.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")


def read_reports(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """All rows reported so far, without the batch id."""
    return spark.read.schema(schema).parquet(output).select(*schema.names)


def latest_time(rows: DataFrame, column: str = "date_time") -> Column:
    """The latest time in a column, as a constant; null if there is none."""
    return F.lit(rows.agg(F.max(column).cast("string")).first()[0]).cast("timestamp_ntz")


def keep_rows_and_latest(rows: DataFrame, column: str, checkpoint: str, batch_id: int) -> Column:
    """Keep ``rows`` for the batch after ``batch_id`` and note the latest time in ``column``, found while they are written."""
    seen = Observation()
    keep_rows(rows.observe(seen, F.max(column).cast("string").alias("latest")), checkpoint, batch_id)
    latest = F.lit(seen.get["latest"]).cast("timestamp_ntz")
    noted = rows.sparkSession.range(1).coalesce(1).select(latest.alias("latest"))
    noted.write.mode("overwrite").parquet(f"{checkpoint}/latest/{batch_id % 2}")
    return latest


def kept_latest(rows: DataFrame, column: str, checkpoint: str, batch_id: int) -> Column:
    """The latest time in ``column`` of the ``rows`` that batch ``batch_id`` kept, as a constant; null if there is none."""
    noted = f"{checkpoint}/latest/{batch_id % 2}"
    if path_exists(rows.sparkSession, noted):
        return latest_time(rows.sparkSession.read.schema("latest timestamp_ntz").parquet(noted), "latest")
    # Before the first batch, and after one by a version that noted no time.
    return latest_time(rows, column)
