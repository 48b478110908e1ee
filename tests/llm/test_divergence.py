"""Divergences of made-up sources against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from staylens.llm import divergence


def expected_rows(rows, least_docs, top_terms):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups.add((lang, source))
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        docs[lang].update(set(terms))
    found = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(counted):
            total = sum(counted[t] for t in kept)
            return {t: 1 + 10**9 * (counted[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def far(p, q):
            return (p - q) ** 2 // (p + q)

        own, usual = shares(counts[lang, source]), shares(counts[lang])
        pairs = []
        for other_lang, other in groups:
            if other_lang == lang and other != source:
                beside = shares(counts[lang, other])
                pairs.append((-sum(far(own[t], beside[t]) for t in kept), other))
        terms = [(-far(own[t], usual[t]), t) for t in kept if counts[lang, source][t] and own[t] > usual[t]]
        by_bytes = lambda item: (item[0], item[1].encode())
        for part, items in (("pair", sorted(pairs, key=by_bytes)), ("term", sorted(terms, key=by_bytes)[:top_terms])):
            found |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.fixture
def rows():
    random.seed(4)
    words = ["The", "cat", "Ärger", "über", "x1y", "don't", "𝄞", "rain", "SEA", "tree", "ümlaut", "stone", "sand"]
    found = [
        (lang, f"s{random.randint(0, 6)}", " ".join(random.choices(words, range(1, 14), k=random.randint(0, 30))))
        for lang in ("en", "de", None)
        for _ in range(60)
    ]
    return [*found, ("en", None, None), ("xx", "lonely", "once"), ("xx", "other", ""), ("en", "s1", "sea " * 4000), ("en", "s1", "sea " * 4000)]


@pytest.mark.parametrize("sizes", [{}, {"sources_per_block": 2, "terms_per_block": 3}])
def test_divergences_equal_plain_python(spark, rows, sizes):
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)
    found = divergence.audit(docs, least_docs=5, top_terms=4, **sizes).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == expected_rows(rows, 5, 4)


def test_long_texts_are_cut_between_terms():
    text = b"Ab cd\n" * 400_000 + b"z" * 3_000_000 + b" end"
    parts = list(divergence.terms_in_blocks(text))
    assert len(parts) > 2 and sum(parts, []) == [b"ab", b"cd"] * 400_000 + [b"z" * 3_000_000, b"end"]


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string, number int, term string")
    assert divergence.audit(docs).collect() == []
