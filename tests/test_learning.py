"""Cluster recommendations and booking propensity: exact rules on built logs, quality on fixtures."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylens.operators import clusters, propensity
from staylens.plans import learning
from staylens.sources.tables import read_table


def test_fill_up_keeps_order_and_distinctness(spark):
    df = spark.createDataFrame([([7, 3],), (None,), ([1, 2, 3, 4, 5, 6],)], "p array<int>")
    out = [r[0] for r in df.select(clusters.fill_up(F.col("p"), [3, 9, 1, 8, 2, 6])).collect()]
    assert out == [[7, 3, 9, 1, 8], [3, 9, 1, 8, 2], [1, 2, 3, 4, 5]]


def test_destination_recommendations_brute_force(spark):
    data = [(1, 5), (1, 5), (1, 9), (1, 4), (1, 4), (1, 7), (1, 8), (1, 2), (2, 3), (2, 3), (3, 6)]
    log = spark.createDataFrame(data, "srch_destination_id int, hotel_cluster int")
    tests = spark.createDataFrame([(10, 1), (11, 2), (12, 99), (13, 1)], "id long, srch_destination_id int")
    got = {r["id"]: r["clusters"] for r in clusters.recommend_by_destination(tests, log).collect()}
    per_dest = {}
    for d, c in data:
        per_dest.setdefault(d, Counter())[c] += 1
    overall = [c for c, _ in sorted(Counter(c for _, c in data).items(), key=lambda kv: (-kv[1], kv[0]))]

    def expected(dest):
        ranked = [c for c, _ in sorted(per_dest.get(dest, Counter()).items(), key=lambda kv: (-kv[1], kv[0]))][:5]
        return (ranked + [c for c in overall if c not in ranked])[:5]

    assert got == {10: expected(1), 11: expected(2), 12: expected(99), 13: expected(1)}


@pytest.fixture(scope="module")
def fixture_log(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    return path, read_table(spark, path, "search_log")


def test_cluster_model_beats_baseline(spark, fixture_log):
    path, log = fixture_log
    quality = clusters.evaluate_cluster_model(log, learning.HOLD_OUT_FROM).first()
    assert quality["held_out_rows"] > 0
    assert quality["map_at_5"] >= 1.5 * quality["baseline_map_at_5"]


def test_cluster_recommender_output_shape(spark, fixture_log):
    path, _ = fixture_log
    out = learning.hotel_cluster_recommender(spark, path)
    tests = read_table(spark, path, "search_log_test")
    rows = out.collect()
    assert len(rows) == tests.count() == len({r["id"] for r in rows})
    for r in rows:
        assert len(r["clusters"]) == 5 == len(set(r["clusters"]))
        assert all(0 <= c <= 99 for c in r["clusters"])


def test_propensity_quality_and_range(spark, fixture_log):
    path, log = fixture_log
    quality = propensity.evaluate_propensity(log, learning.HOLD_OUT_FROM).first()
    assert quality["held_out_bookings"] >= 100
    assert quality["area_under_roc"] >= 0.55
    scored = learning.booking_propensity(spark, path)
    stats = scored.agg(F.min("probability"), F.max("probability"), F.count("*"), F.count_distinct("id")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] == stats[3] == read_table(spark, path, "search_log_test").count()


def test_recommender_serves_searches_with_missing_attributes(spark):
    log = spark.createDataFrame(
        [(1, 2, 50, 7, c) for c in (4, 4, 4, 9, 9, 1)] + [(2, 3, 60, 8, c) for c in (5, 5, 6)],
        "srch_destination_id int, hotel_continent int, hotel_country int, hotel_market int, hotel_cluster int",
    )
    searches = spark.createDataFrame(
        [(1, 1, 2, 50, 7), (2, None, 2, 50, 7), (3, 99, 9, 99, 99)],
        "id long, srch_destination_id int, hotel_continent int, hotel_country int, hotel_market int",
    )
    out = {r["id"]: r["clusters"] for r in clusters.recommend_clusters(clusters.fit_cluster_model(log), searches).collect()}
    assert out[1][:3] == [4, 9, 1]
    assert len(out[2]) == 5 and len(set(out[2])) == 5
    assert out[3] == [4, 5, 9, 1, 6]
