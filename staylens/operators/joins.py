"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_left_join(many: DataFrame, one: DataFrame, keys: Sequence[str], spread: int = 16) -> DataFrame:
    """Left join of many rows per key with at most one row per key, each key dealt over ``spread`` tasks.

    ``one`` is repeated ``spread`` times.  Keep it to one short row per key.
    """
    dealt = many.withColumn("_deal", F.pmod(F.monotonically_increasing_id(), F.lit(spread)))
    deals = F.array(*[F.lit(i).cast("bigint") for i in range(spread)])
    return dealt.join(one.withColumn("_deal", F.explode(deals)), [*keys, "_deal"], "left").drop("_deal")
