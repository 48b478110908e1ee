"""Counts that describe a text's form, computed over whole texts in Arrow batches.

``text_statistics`` is one Python call per batch; everything built on its
counts is a plain Spark expression.  A null text counts as empty: every count
is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.llm import words as W

COUNTS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "characters in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three words that occurs at least twice",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_upper": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_marks": "other ASCII punctuation",
}

_UPPER, _DIGIT, _SYMBOL, _MARK, _SPACE, _INNER, _REST = range(7)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _REST)
    kinds[33:127] = _MARK
    kinds[97:123] = _REST
    kinds[65:91] = _UPPER
    kinds[48:58] = _DIGIT
    kinds[np.frombuffer(b"#*$%&|<>", np.uint8)] = _SYMBOL
    kinds[~W.NOT_SPACE] = _SPACE
    kinds[128:192] = _INNER  # the second and later bytes of a character
    return kinds.astype(np.int32)


_KINDS = _byte_kinds()


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs again in its row, and whether it has occurred before."""
    own = W.mixed(keys + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    again[order[:-1]] = same
    return again | before, before


def count_slice(column: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = W.text_bytes(column)
    n = len(column)
    row = np.repeat(np.arange(n, dtype=np.int32) * 7, np.diff(bounds))
    kinds = np.bincount(row + _KINDS[data], minlength=7 * n).reshape(n, 7)
    words = W.find_words(data, bounds, W.NOT_SPACE)
    row_of_word = words.row_of_word()
    runs, whole = W.window_hashes(words, 3)
    at = np.flatnonzero(whole)
    again, _ = _repeats(runs[at], row_of_word[at])
    repeated = W.covered(at[again], 3, len(words.hashes))
    _, known = _repeats(words.hashes, row_of_word)
    lines = W.find_words(data, bounds, W.NOT_NEWLINE)
    filled = np.searchsorted(words.starts, lines.stops) > np.searchsorted(words.starts, lines.starts)
    row_of_line = lines.row_of_word()[filled]
    _, copied = _repeats(lines.hashes[filled], row_of_line)
    return {
        "n_words": np.diff(words.rows),
        "word_chars": np.diff(bounds) - kinds[:, _SPACE] - kinds[:, _INNER],
        "n_symbols": kinds[:, _SYMBOL],
        "n_dup_lines": np.bincount(row_of_line[copied], minlength=n),
        "n_repeat_words": W.sums_by_row(repeated, words.rows),
        "n_lines": np.bincount(row_of_line, minlength=n),
        "n_distinct_words": W.sums_by_row(~known, words.rows),
        "n_upper": kinds[:, _UPPER],
        "n_digits": kinds[:, _DIGIT],
        "n_marks": kinds[:, _MARK],
    }


def text_statistics(text: Column) -> Column:
    """A struct of the counts in ``COUNTS``, all bigint."""

    @F.arrow_udf("struct<" + ", ".join(f"{name}: bigint" for name in COUNTS) + ">")
    def count(column: pa.Array) -> pa.Array:
        parts = [count_slice(part) for part in W.slices(column, W.BLOCK_BYTES)]
        return W.struct_column(parts, {name: pa.int64() for name in COUNTS})

    return count(text)
