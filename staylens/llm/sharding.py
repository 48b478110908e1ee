"""Deal rows into shards along a Hilbert curve over several columns.

Rows that are close in all chosen columns lie close on the curve, so each shard
covers a small box of values, and a reader that filters on any of the columns
can skip most shards by their minimum and maximum.  Each column is first cut
into cells at its quantiles, so frequent values get more of the curve.  The
sorted rows are cut into runs whose lengths differ by at most one.

Quantiles come from a mergeable sketch, whose size does not grow with the data.
The sort is split at any row, also within a cell that holds much of the table.
Nulls lie in the lowest cell.  Strings are placed by their first seven bytes.
An empty table gives no rows; with fewer rows than shards some shards are empty.
Added columns whose names are taken get underscores at their end, so input
columns of any name survive.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.tables import free_name, saved


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of points given as ``(rows, dimensions)`` cells below ``2**bits`` (Skilling, 2004)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            high = (x[i] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | (x[i] >> level & 1)
    return place


def _as_number(df: DataFrame, name: str) -> Column:
    """A number that keeps the column's order; null comes first."""
    kind = df.schema[name].dataType.simpleString()
    if kind in ("string", "binary"):
        start = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 7)), 14, "0")
        value = F.conv(start, 16, 10).cast("double")
    elif kind in ("date", "timestamp", "timestamp_ntz"):
        value = F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    else:
        value = F.col(name).cast("double")
    return F.coalesce(value, F.lit(float("-inf")))


def curve_place(df: DataFrame, dimensions: Sequence[str], bits: int = 6, error: float = 0.001) -> Column:
    """Each row's place on the Hilbert curve over the columns' quantile cells."""
    numbers = [_as_number(df, name) for name in dimensions]
    marks = [i / (1 << bits) for i in range(1, 1 << bits)]
    edges = df.select(*[n.alias(f"_{i}") for i, n in enumerate(numbers)]).approxQuantile(
        [f"_{i}" for i in range(len(numbers))], marks, error
    )

    @F.arrow_udf("bigint")
    def place(values: pa.Array) -> pa.Array:
        points = values.flatten()
        cells = np.stack([np.searchsorted(np.sort(e), p.to_numpy(zero_copy_only=False)) for e, p in zip(edges, points)], 1)
        return pa.array(hilbert_index(cells, bits), pa.int64())

    return place(F.struct(*[n.alias(f"_{i}") for i, n in enumerate(numbers)]))


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], shards: int, ties: Sequence[str]) -> DataFrame:
    """All rows and columns with ``shard`` (from 0) and ``slot``, the place within it (from 0).

    ``ties`` orders rows of one cell; rows equal in those columns too may trade places between runs.
    The sorted rows are saved as compressed files, since they may hold long texts.
    """
    place, part, at, begin = (free_name(df, name) for name in ("_place", "_part", "_at", "_begin"))
    shard, slot = shard_columns(df)
    # As many sorted runs as the input has parts, so that a task's rows don't grow with the table.
    parts = max(df.rdd.getNumPartitions(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = df.withColumn(place, curve_place(df, dimensions)).repartitionByRange(parts, place, *ties)
    ordered = placed.sortWithinPartitions(place, *ties).drop(place)
    number = F.spark_partition_id()
    offset = F.monotonically_increasing_id() - F.shiftleft(number.cast("bigint"), 33)
    runs = saved(ordered.withColumns({part: number, at: offset}), "sorted-rows")
    total = runs.count()
    sizes = runs.groupBy(part).agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted run, however many rows the table has.
    begins = sizes.select(part, F.coalesce(F.sum("size").over(before), F.lit(0)).alias(begin))
    row = f"(`{begin}` + `{at}`)"
    own = f"(({row} * {shards}) div {max(1, total)})"
    first = f"(({own} * {total} + {shards - 1}) div {shards})"
    return runs.join(F.broadcast(begins), part).select(
        *df.columns, F.expr(own).cast("int").alias(shard), F.expr(f"{row} - {first}").cast("bigint").alias(slot)
    )


def shard_columns(df: DataFrame) -> tuple[str, str]:
    """The names under which ``hilbert_shards`` adds a row's shard and slot to a table."""
    return free_name(df, "shard"), free_name(df, "slot")


def write_shards(sharded: DataFrame, location: str, shard: str = "shard", slot: str = "slot", slots_per_range: int = 20_000) -> None:
    """Write one folder per shard and in it one per range of slots, for readers that prune by column ranges.

    Each task writes the rows it has, in slot order, so a shard is written by
    many tasks.  Rows from ``hilbert_shards`` come in long runs and give few files.
    """
    span = free_name(sharded, "slot_range")
    ranged = sharded.withColumn(span, F.expr(f"`{slot}` div {slots_per_range}"))
    ranged.sortWithinPartitions(shard, span, slot).write.partitionBy(shard, span).parquet(location)
