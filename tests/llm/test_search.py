"""Ranked search on made-up texts against scoring every document in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from staylens.llm import search


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_rows(docs, queries, k):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    held = Counter(term for _, own in counts for term in own)
    n, words = sum(bool(own) for _, own in counts), sum(sum(own.values()) for _, own in counts)
    found = []
    for item, text in set(queries):
        scores = []
        for doc_id, own in counts:
            m = 75 + 25 * sum(own.values()) * n // words
            score = sum(
                floor(1000 * log((2 * n + 2) / (2 * held[term] + 1))) * (10**9 * own[term] // (1000 * own[term] + 12 * m))
                for term in terms_of(text)
            )
            scores.append((-score, doc_id))
        best = [pair for pair in sorted(scores) if pair[0]][:k]
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def corpus():
    random.seed(8)
    words = ["".join(random.choices("abcdeé7", k=random.randint(1, 4))) for _ in range(300)]
    often = [1 / (i + 1) for i in range(300)]
    docs = [" ".join(random.choices(words, often, k=random.choice([0, 3, 20, 90, 400]))) for _ in range(400)]
    docs += [None, "", "!?", docs[3], *[docs[2]] * 40, "ab " * 60_000]
    queries = [(f"q{i}", " ".join(random.choices(words, k=12)).upper()) for i in range(12)]
    queries += [("copy", docs[2]), ("copy2", docs[3]), ("none", None), ("unknown", "zzzz"), ("twice", "ab ab"), ("twice", "ab ab")]
    return list(enumerate(docs)), queries


@pytest.mark.parametrize("block", [256, 7])
def test_ranking_equals_scoring_every_document(spark, corpus, block):
    docs, queries = corpus
    found = search.search(
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
        spark.createDataFrame(queries, "item_id string, text string"),
        k=5,
        block_queries=block,
    )
    assert sorted(tuple(r) for r in found.collect()) == expected_rows(docs, queries, 5)


def test_bounds_are_never_below_scores_and_mostly_close(spark, corpus):
    docs, _ = corpus
    (rows,) = [search.signature_blocks(spark.createDataFrame(docs, "key bigint, text string").coalesce(1)).collect()]
    texts = dict(docs)
    hashes = {key: next(search.term_hashes(search.pa.array([text], search.pa.string()))) for key, text in texts.items()}
    terms = np.unique(np.concatenate(list(hashes.values())))
    asked = search.Queries(["all"], terms, np.full((1, len(terms)), 900.0), 440, sum(map(len, hashes.values())))
    ratios = []
    for row in rows:
        bounds = asked.bounds(row["lengths"], np.frombuffer(row["bitmaps"], np.uint8).reshape(row["width"], -1))[0]
        for key, bound in zip(row["keys"], bounds):
            score = int(asked.scores(hashes[key], np.array([0]))[0])
            assert bound >= score
            ratios += [bound / score] if score else []
    assert sorted(key for row in rows for key in row["keys"]) == sorted(texts) and np.median(ratios) < 1.2


def test_empty_tables_give_no_rows(spark):
    docs, queries = (spark.createDataFrame([(1, "some text")], f"{name} int, text string") for name in ("doc_id", "item_id"))
    assert search.search(docs.limit(0), queries).collect() == search.search(docs, queries.limit(0)).collect() == []
