"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import fresh_location


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write the rows as Parquet under the shared folder and read them back.

    Later steps then neither repeat the work nor depend on the executors that
    did it, and a join on the result can split a hot key, because nothing ties
    the rows to the partitions in which they were made.  The folder's own
    retention removes the files.
    """
    location = fresh_location(df.sparkSession, label)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added if the table has a column of that name; Spark ignores case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_spread(many: DataFrame, one: DataFrame, key: str, spread: int = 16) -> DataFrame:
    """Inner join of many rows per key with one row per key, each key dealt over ``spread`` tasks.

    A key that holds a large share of ``many`` would otherwise meet its partner
    in one task.  ``one`` is repeated ``spread`` times, so keep it small.
    """
    dealt = many.withColumn("_deal", F.pmod(F.xxhash64(*many.columns), F.lit(spread)))
    copies = one.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)).cast("array<bigint>")))
    return dealt.join(copies, [key, "_deal"]).drop("_deal")
