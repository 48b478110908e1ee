"""Group-count-rank building blocks shared by every popularity question.

All rankings are the same plan: filter -> partial count per key -> shuffle on
the key -> final count -> keep the best rows.  Counting before the shuffle means
a hot key (one market may hold a large share of the log) sends one partial
count per map task, never its rows.  Ties are broken by the key columns in
ascending order, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import ensure_checkpoint_dir


def count_by(
    df: DataFrame,
    keys: Sequence[str],
    where: Column | None = None,
    name: str = "popularity",
) -> DataFrame:
    """Rows per key after an optional filter; every repeated row counts."""
    if where is not None:
        df = df.filter(where)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ranking_order(keys: Sequence[str], metric: str = "popularity") -> list[Column]:
    """Metric descending, then the keys ascending."""
    return [F.col(metric).desc()] + [F.col(k).asc() for k in keys]


def top_k(counts: DataFrame, keys: Sequence[str], k: int, metric: str = "popularity") -> DataFrame:
    """The ``k`` best rows, metric descending, ties by ascending keys.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own best
    ``k`` rows and only those reach the final merge, so no full sort happens.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    return counts.orderBy(*ranking_order(keys, metric)).limit(k)


def top_k_per_group(
    counts: DataFrame,
    group: Sequence[str],
    keys: Sequence[str],
    k: int,
    metric: str = "popularity",
    place: str = "place",
) -> DataFrame:
    """Within each group, the ``k`` best rows numbered 1..k in ``place``.

    ``row_number`` followed by a filter on it lets Spark insert a per-partition
    group limit before the window's shuffle, so at most ``k`` rows per group
    and map task move.
    """
    w = Window.partitionBy(*group).orderBy(*ranking_order(keys, metric))
    return counts.withColumn(place, F.row_number().over(w)).filter(F.col(place) <= k)


def global_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "rank", kind: str = "int"
) -> DataFrame:
    """Number all rows 1..n in ``order`` without pulling them into one task.

    A window without ``partitionBy`` would move every row to one partition.
    Instead the rows are range-partitioned and sorted, checkpointed so the
    partitions stay fixed, and each row's number is its position in its
    partition plus the number of rows in earlier partitions.  Only one count
    per partition is gathered.  ``order`` must be a total order for the
    numbering to be deterministic.  ``kind`` is the type of the number; tables of
    more than 2**31 rows need ``bigint``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    located = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, never by the data.
    numbered = located.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast(kind)).drop(
        "_part", "_pos", "_offset"
    )
