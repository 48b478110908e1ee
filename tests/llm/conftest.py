"""Small tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def texts(spark):
    """Build ``(doc_id, text)`` rows, dealt over two partitions."""

    def build(values, first_id=0):
        rows = [(first_id + i, value) for i, value in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2, "doc_id")

    return build


ODD_TEXTS = [None, "", " \t\n", "a", "!?;", "ÀÉ ß", "one two", "same text here", "same text here", "long " * 30_000]
"""Null, empty, without words or letters, repeated, and very long."""


@pytest.fixture
def odd_texts(texts):
    return texts(ODD_TEXTS)
