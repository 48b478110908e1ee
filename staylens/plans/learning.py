"""Learned reports: cluster recommendations and booking propensity for unlabeled searches.

Functions of ``(spark, data_dir)`` learn from ``search_log`` and score every
search of ``search_log_test``.  The learned jobs also print their held-out
quality, measured by training only on searches before 2014-09-01 and scoring
the later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import clusters, propensity
from staylens.sources.tables import read_table

HOLD_OUT_FROM = "2014-09-01 00:00:00"


def top_clusters_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each destination, its five most frequent hotel clusters."""
    return clusters.top_clusters_per_destination(read_table(spark, data_dir, "search_log"))


RECOMMEND_CLUSTERS_FOR_TEST_SEARCHES_SQL = """
WITH per_dest AS (
  SELECT srch_destination_id, hotel_cluster, COUNT(*) AS n FROM search_log GROUP BY ALL),
dest AS (
  SELECT srch_destination_id, list(hotel_cluster ORDER BY n DESC, hotel_cluster)[1:5] AS l
  FROM per_dest GROUP BY srch_destination_id),
overall AS (
  SELECT list(hotel_cluster ORDER BY n DESC, hotel_cluster)[1:10] AS l
  FROM (SELECT hotel_cluster, COUNT(*) AS n FROM search_log GROUP BY hotel_cluster)),
merged AS (
  SELECT t.id, list_concat(coalesce(dest.l, []), overall.l) AS l
  FROM search_log_test t LEFT JOIN dest USING (srch_destination_id), overall)
SELECT id, CAST(list_filter(l, lambda x, i: list_position(l, x) = i)[1:5] AS INTEGER[]) AS clusters
FROM merged
"""


def recommend_clusters_for_test_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five clusters per test search: its destination's top clusters, then the overall favourites."""
    log = read_table(spark, data_dir, "search_log")
    tests = read_table(spark, data_dir, "search_log_test")
    return clusters.recommend_by_destination(tests, log)


def hotel_cluster_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn cluster shares by destination, hotel and country; rank five clusters per test search."""
    log = read_table(spark, data_dir, "search_log")
    quality = clusters.evaluate_cluster_model(log, HOLD_OUT_FROM).first()
    print(
        f"held-out MAP@5 {quality['map_at_5']:.4f} vs most-frequent baseline "
        f"{quality['baseline_map_at_5']:.4f} over {quality['held_out_rows']} searches"
    )
    model = clusters.fit_cluster_model(log)
    return clusters.recommend_clusters(model, read_table(spark, data_dir, "search_log_test"))


def booking_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn booking likelihood from labeled searches; score every test search."""
    log = read_table(spark, data_dir, "search_log")
    quality = propensity.evaluate_propensity(log, HOLD_OUT_FROM).first()
    print(
        f"held-out area under ROC {quality['area_under_roc']:.4f} over {quality['held_out_rows']} searches "
        f"with {quality['held_out_bookings']} bookings"
    )
    model = propensity.fit_propensity(log)
    return propensity.score_propensity(model, read_table(spark, data_dir, "search_log_test"))
