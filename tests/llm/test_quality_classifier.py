"""The rule ensemble against scoring by hand; the labelled texts are made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from staylens.llm import quality_classifier as classifier


def test_scores_add_up_the_weights_of_the_rules_that_hold(spark):
    rules = ((1.5, (("x", ">", 2.0),)), (-0.5, (("x", "<=", 4.0), ("y", ">", 0.0))), (9.0, (("x", ">", 7.0), ("y", ">", 7.0))))
    values = spark.createDataFrame([(x, y) for x in range(6) for y in range(2)], "x int, y int")
    model = classifier.RuleModel(0.25, rules)
    for row in values.select("x", "y", model.score({"x": F.col("x"), "y": F.col("y")}).alias("score")).collect():
        total = 0.25 + 1.5 * (row.x > 2) - 0.5 * (row.x <= 4 and row.y > 0)
        assert row.score == pytest.approx(1 / (1 + math.exp(-total)))


def test_paths_of_a_tree_become_rules():
    tree = "Tree 0:\n  If (feature 1 <= 0.5)\n   If (feature 0 <= 3.0)\n    Predict: 0.0\n   Else (feature 0 > 3.0)\n    Predict: 1.0\n  Else (feature 1 > 0.5)\n   Predict: 0.0"
    low, high = ("b", "<=", 0.5), ("b", ">", 0.5)
    assert classifier.tree_rules(tree, ["a", "b"]) == {(low,), (low, ("a", "<=", 3.0)), (low, ("a", ">", 3.0)), (high,)}


def test_held_out_texts_are_told_apart(spark, odd_texts):
    draw = random.Random(9)
    words = "the river runs past old stone houses where people meet every morning before work begins again".split()

    def text(good):
        own = draw.choices(words, k=draw.randint(20, 80))
        return " ".join(own) if good else " ".join(w.upper() + draw.choice("#$|") * 3 for w in own)

    rows = [(i, text(i % 2), i % 2) for i in range(400)]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i < 300] + [(None, 1), (5000, 0)], "doc_id bigint, quality int")
    model = classifier.fit(docs, labels)
    told = docs.select("doc_id", classifier.quality_score(model, F.col("text")).alias("score")).filter("doc_id >= 300").collect()
    assert all((row.score > 0.5) == (row.doc_id % 2 == 1) for row in told)
    scores = [row.score for row in odd_texts.select(classifier.quality_score(model, F.col("text")).alias("score")).collect()]
    assert len(scores) == 10 and all(0 <= score <= 1 for score in scores)


def test_without_labels_every_text_scores_half(spark, odd_texts):
    model = classifier.fit(odd_texts, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {row[0] for row in odd_texts.select(classifier.quality_score(model, F.col("text"))).collect()} == {0.5}
