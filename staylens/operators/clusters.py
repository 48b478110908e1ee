"""Hotel-cluster recommendations learned from cluster frequencies in the labeled log.

The model counts how often each hotel cluster occurs for each value of a few
search attributes (the destination, the hotel, the hotel's country), turns the
counts into shares, and scores a search by a weighted sum of its attributes'
shares.  The five best clusters are proposed, filled up from the clusters most
frequent overall.

Scoring works on distinct attribute tuples rather than on searches: the tuples
are few compared with the searches, each joins at most one row per cluster of
each attribute table, and the resulting lists are joined back to the searches
by the tuple.  No pair of searches is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.joins import spread_left_join
from staylens.operators.ranking import count_by, top_k_per_group


def top_clusters_per_destination(log: DataFrame, k: int = 5) -> DataFrame:
    """For each destination, its ``k`` most frequent clusters (ties to the smaller id), numbered by place."""
    counts = count_by(log, ["srch_destination_id", "hotel_cluster"], name="events")
    ranked = top_k_per_group(counts, ["srch_destination_id"], ["hotel_cluster"], k, metric="events")
    return ranked.select("srch_destination_id", "place", "hotel_cluster", "events")


def most_frequent_clusters(log: DataFrame, k: int) -> list[int]:
    """The ``k`` clusters with the most rows overall, ties to the smaller id.

    Returns at most ``k`` integers, so it is safe to bring to the driver.
    """
    counts = count_by(log, ["hotel_cluster"], name="events").filter(F.col("hotel_cluster").isNotNull())
    rows = counts.orderBy(F.col("events").desc(), F.col("hotel_cluster")).limit(k).collect()
    return [int(r["hotel_cluster"]) for r in rows]


def fill_up(preferred: Column, fallback: Sequence[int], k: int = 5) -> Column:
    """``preferred`` clusters first, then ``fallback`` ones not yet chosen, cut to ``k``."""
    fallback_arr = F.array(*[F.lit(int(c)) for c in fallback]) if fallback else F.array().cast("array<int>")
    merged = F.array_distinct(F.concat(F.coalesce(preferred, F.array().cast("array<int>")), fallback_arr))
    return F.slice(merged, 1, k)


def _ordered_list(ranked: DataFrame, group: Sequence[str], value: str, order: str, name: str) -> DataFrame:
    """Collect ``value`` per group into an array sorted by ``order`` (a few rows per group)."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return ranked.groupBy(*group).agg(F.transform(pairs, lambda p: p["v"]).alias(name))


def destination_cluster_lists(log: DataFrame, k: int = 5) -> DataFrame:
    """Per destination, the array of its top ``k`` clusters, best first."""
    top = top_clusters_per_destination(log, k)
    return _ordered_list(top, ["srch_destination_id"], "hotel_cluster", "place", "clusters")


def recommend_by_destination(searches: DataFrame, log: DataFrame, k: int = 5) -> DataFrame:
    """One row per search id: its destination's top clusters, then the overall most frequent ones.

    The destination lists (one row per destination) are joined to the searches
    on the destination; each destination's searches are dealt over several
    tasks, so a hot one does not hold up the join.
    """
    overall = most_frequent_clusters(log, 2 * k)
    lists = destination_cluster_lists(log, k)
    joined = spread_left_join(searches.select("id", "srch_destination_id"), lists, ["srch_destination_id"])
    return joined.select("id", fill_up(F.col("clusters"), overall, k).alias("clusters"))


@dataclass(frozen=True)
class ClusterModel:
    """Weighted cluster shares for every attribute level, and the overall fallback list.

    ``scores`` has one row per (level, attribute values, cluster): ``level``
    numbers the attribute sets of ``levels``, attributes a level does not use
    are null, and ``score`` is the level's weight times the cluster's share of
    the rows with those attribute values.
    """

    levels: list[tuple[list[str], float]]
    scores: DataFrame = field(repr=False)
    fallback: list[int]

    @property
    def attributes(self) -> list[str]:
        seen: list[str] = []
        for cols, _ in self.levels:
            seen.extend(c for c in cols if c not in seen)
        return seen


DEFAULT_LEVELS: list[tuple[list[str], float]] = [
    (["srch_destination_id"], 1.0),
    (["hotel_continent", "hotel_country", "hotel_market"], 0.4),
    (["hotel_country"], 0.1),
]


def _grouping_id(columns: Sequence[str], used: Sequence[str]) -> int:
    # Spark's grouping_id sets the bit of every column left out, first column highest.
    return sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in used)


def fit_cluster_model(
    log: DataFrame, levels: Sequence[tuple[list[str], float]] = DEFAULT_LEVELS, k: int = 5
) -> ClusterModel:
    """Count clusters per attribute value for every level in one aggregation, and weigh their shares.

    Grouping sets compute all levels from a single scan of the log; the
    counts combine map-side before the one shuffle.
    """
    levels = [(list(c), w) for c, w in levels]
    attrs: list[str] = []
    for cols, _ in levels:
        attrs.extend(c for c in cols if c not in attrs)
    grouped_cols = [*attrs, "hotel_cluster"]
    labeled = log.filter(F.col("hotel_cluster").isNotNull())
    sets = [[*cols, "hotel_cluster"] for cols, _ in levels]
    counts = labeled.groupingSets(sets, *grouped_cols).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )
    level_of = F.lit(None).cast(T.IntegerType())
    weight_of = F.lit(None).cast(T.DoubleType())
    for i, (cols, weight) in enumerate(levels):
        match = F.col("gid") == _grouping_id(grouped_cols, [*cols, "hotel_cluster"])
        level_of = F.when(match, F.lit(i)).otherwise(level_of)
        weight_of = F.when(match, F.lit(float(weight))).otherwise(weight_of)
    with_level = counts.select(*attrs, "hotel_cluster", "n", level_of.alias("level"), weight_of.alias("weight"))
    total = F.sum("n").over(Window.partitionBy("level", *attrs))
    scores = with_level.select(
        "level", *attrs, "hotel_cluster", (F.col("weight") * F.col("n") / total).alias("score")
    )
    return ClusterModel(levels, scores, most_frequent_clusters(labeled, 2 * k))


def recommend_clusters(model: ClusterModel, searches: DataFrame, keep: Sequence[str] = ("id",), k: int = 5) -> DataFrame:
    """One row per search: its ``keep`` columns and ``k`` distinct clusters, best first.

    Each distinct attribute tuple is expanded into one lookup row per level
    (attributes outside the level set to null) and joined once to the model's
    scores on the level and the attributes, null matching null.  A tuple
    meets at most one score row per cluster and level.
    """
    attrs = model.attributes
    tuples = searches.select(*attrs).distinct()
    lookups = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("level"),
                    *[(F.col(a) if a in cols else F.lit(None).cast(tuples.schema[a].dataType)).alias(f"_k_{a}") for a in attrs],
                )
                for i, (cols, _) in enumerate(model.levels)
            ]
        )
    )
    expanded = tuples.select(*attrs, lookups.alias("_l")).select(*attrs, "_l.*")
    scores = model.scores.select(
        F.col("level").alias("_level"), *[F.col(a).alias(f"_s_{a}") for a in attrs], "hotel_cluster", "score"
    )
    condition = [expanded["level"] == scores["_level"]] + [
        expanded[f"_k_{a}"].eqNullSafe(scores[f"_s_{a}"]) for a in attrs
    ]
    scored = expanded.join(scores, condition).select(*attrs, "hotel_cluster", "score")
    summed = scored.groupBy(*attrs, "hotel_cluster").agg(F.sum("score").alias("score"))
    best = top_k_per_group(summed, attrs, ["hotel_cluster"], k, metric="score")
    lists = _ordered_list(best, attrs, "hotel_cluster", "place", "ranked")
    keep = list(keep)
    # Filling up after the join also serves searches with a null attribute, which match no list.
    joined = spread_left_join(searches.select(*keep, *[a for a in attrs if a not in keep]), lists, attrs)
    return joined.select(*keep, fill_up(F.col("ranked"), model.fallback, k).alias("clusters"))


def mean_average_precision_at_5(recommended: DataFrame, truth_col: str = "hotel_cluster") -> Column:
    """Mean over rows of 1/position of the true cluster in ``clusters`` (0 when absent)."""
    pos = F.array_position(F.col("clusters"), F.col(truth_col))
    return F.avg(F.when(pos > 0, 1.0 / pos).otherwise(0.0))


def evaluate_cluster_model(log: DataFrame, cutoff: str, k: int = 5) -> DataFrame:
    """Train before ``cutoff`` (date_time), score later rows; MAP@5 of the model and of the overall top five."""
    before = log.filter(F.col("date_time") < F.lit(cutoff).cast(T.TimestampNTZType()))
    after = log.filter(F.col("date_time") >= F.lit(cutoff).cast(T.TimestampNTZType()))
    after = after.filter(F.col("hotel_cluster").isNotNull())
    model = fit_cluster_model(before, k=k)
    judged = recommend_clusters(model, after, keep=["hotel_cluster"], k=k)
    baseline = F.array(*[F.lit(c) for c in model.fallback[:k]])
    base_pos = F.array_position(baseline, F.col("hotel_cluster"))
    return judged.agg(
        mean_average_precision_at_5(judged).alias("map_at_5"),
        F.avg(F.when(base_pos > 0, 1.0 / base_pos).otherwise(0.0)).alias("baseline_map_at_5"),
        F.count(F.lit(1)).alias("held_out_rows"),
    )
