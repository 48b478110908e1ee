"""Continuous typing of arriving text log files, with a quarantine for bad rows.

Each micro-batch is split into accepted rows (typed like the search log) and
rejected rows (unchanged, with the names of their failing working columns).
Both are written under a partition named after the batch id with overwrite,
so a batch replayed after a restart replaces its own partial output: every
input row lands exactly once in the typed table or in the quarantine.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.records import accepted_rows, rejected_rows


def ingest_text_log(
    text_events: DataFrame, typed_output: str, quarantine_output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Type every arriving text row into ``typed_output`` or quarantine it in ``quarantine_output``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted_rows(held).write.mode("overwrite").parquet(f"{typed_output}/batch_id={batch_id}")
            rejected_rows(held).write.mode("overwrite").parquet(f"{quarantine_output}/batch_id={batch_id}")
        finally:
            held.unpersist()

    writer = text_events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """All rows written so far to an ingest output, without the batch id."""
    return spark.read.parquet(output).drop("batch_id")
