"""CSV readers for the search log.

Columns are bound by the header's names, never by position: giving the reader a
fixed schema for a wider or reordered file would silently read the wrong
columns.  ``enforceSchema=False`` makes Spark check every file's header against
the first one, so files whose headers list columns in different orders fail
instead of being mixed up.

A line with fewer fields than the header leaves its missing columns null; whether
that matters is for the caller's checks to say.

``multiLine`` defaults to on so a quoted value that spans lines stays one value;
each file is then read by one task, so write inputs as many moderate files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _reader(spark: SparkSession, multi_line: bool, options: dict[str, str] | None):
    reader = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def read_csv_text(
    spark: SparkSession,
    paths: str | Sequence[str],
    multi_line: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read CSV with header, every column as a string (no inference pass)."""
    return _reader(spark, multi_line, options).option("inferSchema", False).csv(paths)


def read_csv_inferred(
    spark: SparkSession,
    paths: str | Sequence[str],
    multi_line: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read CSV with header, inferring each column's type from the values.

    Inference costs a full extra pass over the input before the query runs.
    """
    return _reader(spark, multi_line, options).option("inferSchema", True).csv(paths)


def inferred_column_types(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: its position, name and type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, inferred_type string")
