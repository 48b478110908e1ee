"""Streaming readers over a folder where log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staylens.operators.records import MALFORMED_LINE
from staylens.schema import LOG_SCHEMA, TEXT_LOG_SCHEMA


def arriving_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream of the rows of files appearing in ``folder``, oldest files first."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(folder)


def arriving_log(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of typed log rows from Parquet files arriving in ``folder``."""
    return arriving_files(spark, folder, LOG_SCHEMA, "parquet", max_files_per_trigger)


def arriving_text_log(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, fmt: str = "csv"
) -> DataFrame:
    """A stream of text log rows from CSV files with header (or Parquet of strings) arriving in ``folder``.

    CSV headers are checked against the 24 column names in order, so a file
    with reordered columns fails instead of binding values to wrong columns.
    Lines with more or fewer fields than the header keep their whole text in
    the column ``malformed_line``.
    """
    if fmt != "csv":
        return arriving_files(spark, folder, TEXT_LOG_SCHEMA, fmt, max_files_per_trigger)
    options = {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": MALFORMED_LINE,
    }
    schema = T.StructType([*TEXT_LOG_SCHEMA.fields, T.StructField(MALFORMED_LINE, T.StringType())])
    return arriving_files(spark, folder, schema, fmt, max_files_per_trigger, options)
