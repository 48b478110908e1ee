"""Small-memory, one-pass estimates: heavy hitters and distinct counts.

Heavy hitters use the Misra-Gries frequent-items summary.  Each task reads its
partition in Arrow batches and keeps at most ``capacity`` counters: the exact
key counts of up to ``ROWS_PER_MERGE`` buffered rows are added in, and whenever
more than ``capacity`` counters exist, the (capacity+1)-th largest value is
subtracted from all of them and counters that reach zero are dropped.  Every estimate undercounts its key by
at most n / (capacity + 1), n being the rows the task saw.  The per-task
summaries are then added up by key: the errors add to at most N / (capacity+1)
over all N rows, whatever the partitioning, and only ``capacity`` rows per task
cross the network.  A hot key costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.ranking import top_k


ROWS_PER_MERGE = 1 << 18


def _summarize(keys: list[str], capacity: int, rows_per_merge: int = ROWS_PER_MERGE):
    def merge(counters: pd.Series, buffered: list[pd.DataFrame]) -> pd.Series:
        rows = pd.concat(buffered, ignore_index=True) if len(buffered) > 1 else buffered[0]
        exact = rows.groupby(keys, dropna=False, sort=False).size().astype("int64")
        counters = exact if counters.empty else counters.add(exact, fill_value=0).astype("int64")
        if len(counters) > capacity:
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters[counters > cut] - cut
        return counters

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        buffered: list[pd.DataFrame] = []
        pending = 0
        for batch in batches:
            if batch.empty:
                continue
            buffered.append(batch)
            pending += len(batch)
            if pending >= rows_per_merge:
                counters = merge(counters, buffered)
                buffered, pending = [], 0
        if buffered:
            counters = merge(counters, buffered)
        if counters.empty:
            return
        out = counters.rename("estimate").reset_index()
        out.columns = [*keys, "estimate"]
        yield out

    return summarize


def heavy_hitters(
    df: DataFrame, keys: Sequence[str], capacity: int = 2000, rows_per_merge: int = ROWS_PER_MERGE
) -> DataFrame:
    """Keys with their Misra-Gries count estimates (``estimate``), summed over all tasks.

    For every key, true count - N/(capacity+1) <= estimate <= true count, N
    being the number of rows of ``df``.  Keys absent from the result have true
    count at most N/(capacity+1).
    """
    keys = list(keys)
    fields = [f for f in df.select(*keys).schema.fields]
    schema = T.StructType([*fields, T.StructField("estimate", T.LongType(), False)])
    partial = df.select(*keys).mapInPandas(_summarize(keys, capacity, rows_per_merge), schema)
    return partial.groupBy(*keys).agg(F.sum("estimate").alias("estimate"))


def approx_top_k(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    where: Column | None = None,
    capacity: int = 2000,
    name: str = "popularity",
) -> DataFrame:
    """The ``k`` keys with the largest estimated counts, estimates within N/(capacity+1).

    With the default capacity every reported count lies within 0.05% of the
    filtered row count N of the true count.
    """
    if where is not None:
        df = df.filter(where)
    estimates = heavy_hitters(df, keys, capacity).withColumnRenamed("estimate", name)
    return top_k(estimates, list(keys), k, metric=name)


def approx_distinct_by(
    df: DataFrame, keys: Sequence[str], column: str, name: str, relative_error: float = 0.02
) -> DataFrame:
    """Per key, a HyperLogLog++ estimate of the distinct values of ``column``.

    Sketches merge map-side, so each task ships one small sketch per key.  At
    the default 2% relative standard error a sketch holds 4096 registers, and
    about 99% of estimates fall within 5% of the exact count; 1% error costs
    four times the memory and about twice the time.  The estimate is at least
    1 for any key that has rows.
    """
    est = F.approx_count_distinct(column, rsd=relative_error)
    return df.groupBy(*keys).agg(F.greatest(est, F.lit(1)).cast(T.LongType()).alias(name))
