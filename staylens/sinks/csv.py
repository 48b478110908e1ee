"""Headerless CSV output and reading it back.

Writer options are Spark's defaults unless given: null becomes an empty field,
numbers are plain decimals, dates ``yyyy-MM-dd``.  Timestamps without a zone are
written ``yyyy-MM-dd HH:mm:ss``, as the log itself spells them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_WRITE_OPTIONS = {
    "header": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

LOSSLESS_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "lineSep": "\n",
}
"""Writer and reader options under which every text value survives: nothing trimmed, quotes doubled."""


def _writer(df: DataFrame, mode: str, options: dict[str, str] | None):
    writer = df.write.mode(mode)
    for key, value in {**DEFAULT_WRITE_OPTIONS, **(options or {})}.items():
        writer = writer.option(key, value)
    return writer


def write_csv_dir(
    df: DataFrame, out: str, mode: str = "errorifexists", options: dict[str, str] | None = None
) -> None:
    """Write ``df`` as a headerless CSV folder, one part file per partition.

    The default mode fails when ``out`` exists and leaves it unchanged.
    """
    _writer(df, mode, options).csv(out)


def write_single_csv(
    df: DataFrame,
    out: str,
    order: Sequence[Column] | None = None,
    mode: str = "errorifexists",
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` as exactly one headerless CSV data file, lines in ``order`` when given.

    All rows pass through one writer task: right for rankings, and for exports
    whose consumer needs one file.  Use :func:`write_csv_dir` for large tables.
    """
    single = df.coalesce(1)
    if order:
        single = single.sortWithinPartitions(*order)
    _writer(single, mode, options).csv(out)


def read_csv_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Parse every line of every part file under ``path`` into ``schema``'s columns."""
    return spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Rows written with ``LOSSLESS_OPTIONS``: values may span lines, and empty text differs from null."""
    reader = spark.read.schema(schema).options(**LOSSLESS_OPTIONS)
    # An empty field is null and a quoted one empty text; a null marker that no value equals keeps them apart.
    return reader.options(header="false", multiLine="true", mode="FAILFAST", nullValue=uuid.uuid4().hex).csv(path)


def read_numbered_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Like :func:`read_csv_lines` for a one-file result, adding ``line_no`` 1, 2, 3 in file order.

    Meant for ranking files of a few lines: numbering uses one window partition.
    """
    rows = read_csv_lines(spark, path, schema).withColumn("_order", F.monotonically_increasing_id())
    numbered = rows.withColumn("line_no", F.row_number().over(Window.orderBy("_order")))
    return numbered.select("line_no", *[c for c in rows.columns if c != "_order"])
