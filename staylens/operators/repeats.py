"""Row counts and exact-repeat counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, every row counting."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def repeat_summary(df: DataFrame) -> DataFrame:
    """One row: total rows, rows left after collapsing exact repeats, and their difference.

    Rows are grouped on all columns (nulls equal to nulls) with a count per
    group, so one scan yields both totals.  Copies collapse map-side before the
    shuffle: even a group of copies holding a large share of the log sends one
    partial count per task.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    totals = groups.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return totals.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))
