"""Parquet tables in a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` of ``data_dir``.

    Tables with a fixed layout (the typed, text and test logs) are read with
    their declared schema, which skips reading the footer to infer it; other
    tables, or ``declared=False``, use the schema in the Parquet footer.
    """
    schema = TABLE_SCHEMAS.get(name) if declared else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def binary_columns_as_text(df: DataFrame) -> DataFrame:
    """Cast every binary column to text (bytes decoded as UTF-8); all else unchanged.

    The session setting ``spark.sql.parquet.binaryAsString`` only affects files
    without a string annotation and cannot be given per read, so the cast is
    explicit.  Column order and names are kept.
    """
    cols = [
        F.col(f.name).cast(T.StringType()).alias(f.name) if isinstance(f.dataType, T.BinaryType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_parquet_binary_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet so that binary columns come back as text."""
    return binary_columns_as_text(spark.read.parquet(path))
