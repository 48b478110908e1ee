"""Pairs of things that share a user or a group, found without a task that holds all pairs of one group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.ranking import top_k_per_group
from staylens.schema import HOTEL_KEY

OTHER_KEY = ["other_continent", "other_country", "other_market"]


def pairs_in_groups(groups: DataFrame, group: str, members: str, per_block: int = 128) -> DataFrame:
    """``(one, other)`` for every two different members of a group's sorted array, ``one`` being the smaller.

    The members are cut into blocks, and every two blocks of a group are paired
    on their own, dealt over all tasks.  So the largest group costs many small
    pieces of work, not one large one.
    """
    blocks = F.transform(F.sequence(F.lit(1), F.size(members), F.lit(per_block)), lambda at: F.slice(members, at, per_block))
    one = groups.filter(F.size(members) > 1).select(group, F.posexplode(blocks).alias("at", "ones"), blocks.alias("blocks"))
    pieces = one.select(group, "at", "ones", F.posexplode("blocks").alias("beside", "others")).filter("beside >= at")
    dealt = pieces.repartition(group, "at", "beside")
    pairs = dealt.select(F.explode("ones").alias("one"), "others").select("one", F.explode("others").alias("other"))
    return pairs.filter("one < other")


def common_users(log: DataFrame, hotels_per_block: int = 128) -> DataFrame:
    """``(one, other, common_users)`` for each pair of hotels that some user searched both of, ``one`` being the smaller.

    Pairs are counted where they arise, and one count per pair and task is shuffled.
    """
    users = log.groupBy("user_id").agg(F.array_sort(F.collect_set(F.struct(*HOTEL_KEY))).alias("hotels"))
    pairs = pairs_in_groups(users, "user_id", "hotels", hotels_per_block)
    return pairs.groupBy("one", "other").agg(F.count(F.lit(1)).alias("common_users"))


def hotels_searched_together(log: DataFrame, k: int = 5) -> DataFrame:
    """For each hotel the ``k`` others with the most common searchers, ties by ascending key."""
    pairs = common_users(log)

    def listed(hotel: str, other: str) -> list[Column]:
        own = [F.col(hotel)[c].alias(c) for c in HOTEL_KEY]
        return [*own, *[F.col(other)[c].alias(o) for c, o in zip(HOTEL_KEY, OTHER_KEY)], F.col("common_users")]

    both = F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))).alias("pair")
    mirrored = pairs.select(both, "common_users").select("pair.one", "pair.other", "common_users").select(*listed("one", "other"))
    best = top_k_per_group(mirrored, HOTEL_KEY, OTHER_KEY, k, "common_users")
    return best.select(*HOTEL_KEY, "place", *OTHER_KEY, "common_users")
