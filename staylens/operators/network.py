"""How central hotels are among those that share searchers, by a random walk over users and hotels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.schema import HOTEL_KEY
from staylens.session import ensure_checkpoint_dir

MOST_HOTELS_TO_BROADCAST = 1_000_000


def hotel_network_rank(log: DataFrame, restart: float = 0.15, tolerance: float = 1e-9, steps_per_check: int = 5) -> DataFrame:
    """The share of steps that an endless walk spends at each hotel; the shares sum to 1.

    A step leads from a hotel to one of its searchers and on to one of the hotels
    that user searched, or with probability ``restart`` to any hotel.  Steps are
    repeated until no share changes by more than ``tolerance`` of itself.

    Users who searched the same hotels are one crowd.  Crowds are placed once,
    so a step reads them where they lie and shuffles one sum per hotel and task,
    however many users a hotel has.
    """
    ensure_checkpoint_dir(log.sparkSession)
    users = log.groupBy("user_id").agg(F.array_sort(F.collect_set(F.struct(*HOTEL_KEY))).alias("hotels"))
    crowds = users.groupBy("hotels").agg(F.count(F.lit(1)).alias("users")).withColumn("crowd", F.monotonically_increasing_id())
    members = crowds.select("crowd", "users", F.size("hotels").alias("size"), F.explode("hotels").alias("hotel"))
    placed = members.repartition("crowd").sortWithinPartitions("crowd").checkpoint()

    hotels = placed.groupBy("hotel").agg(F.sum("users").alias("searchers")).checkpoint()
    n, seen = hotels.agg(F.count(F.lit(1)), F.sum("searchers")).first()
    # Without restarts the walk would spend its time in proportion to the searchers.
    scores = hotels.withColumn("score", F.col("searchers") / F.lit(seen))
    in_crowd = Window.partitionBy("crowd")
    change = 1.0 if n else 0.0
    while change > tolerance:
        before = scores
        for _ in range(steps_per_check):
            near = F.broadcast(scores) if n <= MOST_HOTELS_TO_BROADCAST else scores
            walked = placed.join(near, "hotel").withColumn("arriving", F.sum(F.col("score") / F.col("searchers")).over(in_crowd))
            reached = walked.groupBy("hotel").agg(
                F.first("searchers").alias("searchers"), F.sum(F.col("users") * F.col("arriving") / F.col("size")).alias("walked")
            )
            scores = reached.select("hotel", "searchers", (restart / n + (1 - restart) * F.col("walked")).alias("score"))
        scores = scores.checkpoint()
        moved = scores.join(before.select("hotel", F.col("score").alias("old")), "hotel")
        change = moved.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0]
    return scores.select(*[F.col("hotel")[c].alias(c) for c in HOTEL_KEY], "score")
