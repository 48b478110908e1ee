"""Destinations that largely the same users search, found by MinHash signatures in bands.

A signature holds, for each of many hash functions, the smallest hash among a
destination's searchers.  Two destinations agree in one of them with a
probability equal to their similarity, so those that agree in all hashes of
some band are likely to be alike.  Only such candidates are compared, exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.together import pairs_in_groups
from staylens.session import ensure_checkpoint_dir


def destinations_with_alike_searchers(log: DataFrame, at_least: float = 0.5, bands: int = 32, hashes_per_band: int = 3) -> DataFrame:
    """Pairs of destinations whose shared searchers are ``at_least`` that part of all who searched either.

    With the given bands a pair right at one half is found with a probability
    of 98.6%, and more similar ones almost always.  Every similarity is exact.
    Destinations with a single searcher are left out, and so are rows without a
    user or a destination.
    """
    ensure_checkpoint_dir(log.sparkSession)
    seen = log.select(F.col("srch_destination_id").alias("destination"), "user_id").dropna().distinct().checkpoint()
    hashes = [F.min(F.xxhash64("user_id", F.lit(i))).alias(f"hash_{i}") for i in range(bands * hashes_per_band)]
    signed = seen.groupBy("destination").agg(F.count(F.lit(1)).alias("searchers"), *hashes).filter("searchers > 1")
    keys = [
        F.xxhash64(F.lit(band), *[f"hash_{band * hashes_per_band + i}" for i in range(hashes_per_band)]) for band in range(bands)
    ]
    banded = signed.select(F.struct("destination", "searchers").alias("item"), F.explode(F.array(*keys)).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.array_sort(F.collect_list("item")).alias("items"))
    fewer, more = F.least("one.searchers", "other.searchers"), F.greatest("one.searchers", "other.searchers")
    candidates = pairs_in_groups(buckets, "bucket", "items").filter(fewer >= at_least * more).distinct()

    smaller_first = F.col("one.searchers") <= F.col("other.searchers")
    sides = candidates.select(
        F.when(smaller_first, F.col("one")).otherwise(F.col("other")).alias("small"),
        F.when(smaller_first, F.col("other")).otherwise(F.col("one")).alias("large"),
    )
    users = sides.join(seen.withColumnRenamed("destination", "in_small"), F.col("small.destination") == F.col("in_small"))
    both = users.withColumn("destination", F.col("large.destination")).join(seen, ["destination", "user_id"])
    shared = both.groupBy("small", "large").agg(F.count(F.lit(1)).alias("shared"))
    similarity = F.col("shared") / (F.col("small.searchers") + F.col("large.searchers") - F.col("shared"))
    return shared.select(
        F.least("small.destination", "large.destination").alias("destination_a"),
        F.greatest("small.destination", "large.destination").alias("destination_b"),
        similarity.alias("similarity"),
    ).filter(F.col("similarity") >= at_least)
