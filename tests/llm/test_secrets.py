"""Credentials in texts against plain Python; every key and password here is made up for the tests."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from staylens.llm import secrets

ASSIGNED = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def known_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(start, secrets.KINDS[kind], stop) for start, kind, stop in sorted(found)]


def mixed_texts():
    random.seed(3)
    parts = [
        "token: token: abcdef", "PASSWORD = 'hunter-2.x'", "api_key:12345", "apikey=\"" + "0f" * 20 + '"', "𝄞é ", "\n",
        "AKIA" + "7Q" * 8, "AKIAAKIA" + "Z" * 11, "deadbeef" * 3, "a1" * 11, "plain words here ", "secret", ":", "= ", "x" * 30,
    ]
    return ["".join(random.choices(parts, k=random.randint(1, 12))) for _ in range(150)]


@pytest.fixture(scope="module")
def models():
    """Random strings of all key characters, and identifiers joined from common words."""
    random.seed(5)
    words = "the user name data page file list value index count token read write order price hotel night".split()
    strings = ["".join(random.choices(secrets.CHARACTERS, k=40)) for _ in range(400)]
    names = ["_".join(random.choices(words, k=5)) for _ in range(400)]

    def pairs(values):
        counts: dict[str, int] = {}
        for value in values:
            for pair in map("".join, zip(value, value[1:])):
                counts[pair] = counts.get(pair, 0) + 1
        return counts

    return secrets.transition_evidence(pairs(strings), pairs(names))


def test_known_forms_equal_plain_python(texts, odd_texts, models):
    docs = texts(mixed_texts(), first_id=100).union(odd_texts)
    for row in secrets.find_secrets(docs, models).collect():
        found = [(s.start, s.kind, s.stop) for s in row.secrets if s.kind != "random"]
        assert found == known_spans(row.text)


def test_many_finds_in_one_text(texts, models):
    text = "token=abcdefgh " * 3000
    (row,) = secrets.find_secrets(texts([text]), models).collect()
    assert [(s.start, s.stop) for s in row.secrets] == [(15 * i, 15 * i + 14) for i in range(3000)]


def test_unlabelled_random_strings_are_told_from_identifiers(texts, models):
    random.seed(11)
    keys = ["".join(random.choices(string.ascii_letters + string.digits, k=28)) for _ in range(60)]
    names = ["_".join(random.sample("night hotel price order write read count index value list page".split(), 4)) for _ in range(60)]
    rows = secrets.find_secrets(texts([f"see {value} there" for value in keys + names]), models).collect()
    told = {row.doc_id: [(s.kind, s.start, s.stop) for s in row.secrets] for row in rows}
    caught = sum(told[i] == [("random", 4, 32)] for i in range(60))
    assert caught >= 57 and not any(told[i] for i in range(60, 120))


def test_models_learn_from_the_texts_themselves(spark, texts):
    random.seed(2)
    key = lambda: "".join(random.choices("0123456789abcdef", k=32))
    docs = texts([f"the quiet_river_runs_along_old_bridges token = {key()}" for _ in range(300)])
    models = secrets.fit(docs)
    strings = spark.createDataFrame([("7f3a9c0e5b1d8264af",), ("old_river_runs_along",)], "v string")
    random_one, ordinary = (row.score for row in strings.select(models.score(F.col("v")).alias("score")).collect())
    assert random_one > 8 > 0 > ordinary
    nothing = secrets.fit(docs.limit(0))
    assert strings.select(nothing.score(F.col("v")).alias("score")).first().score == 0
