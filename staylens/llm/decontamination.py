"""Find benchmark passages in training documents by winnowed fingerprints.

A passage counts as leaked when ``window`` consecutive words of a benchmark
item stand consecutively in a document.  Both sides are cut into short runs of
words (k-grams).  Of every stretch of neighbouring k-grams only the one with
the smallest hash is kept as a fingerprint.  Two texts that share ``window``
words share such a stretch, hence its smallest hash, so no leak is missed.  The
document's fingerprints are joined with those of the benchmark, and each hit is
extended to the full windows around it, which are compared in turn.

The benchmark's fingerprints travel to the tasks that read the documents, so
documents are never shuffled.  Spark tasks build them in blocks of about
``block_bytes`` of item text.  Blocks are worked through one after another, each
against all documents, so the memory needed doesn't grow with the benchmark.

Defined results: a null text has no words; a document without words is clean;
items without words occur nowhere; an item shorter than ``window`` is one
window of its own length; items that repeat an id count once; items without an
id are ignored; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm import words as W
from staylens.llm.tables import saved

HITS = "struct<n_words: bigint, hit_words: array<struct<start: bigint, stop: bigint>>, items: array<string>>"


class WindowIndex:
    """Windows of one length over some items: fingerprints to find them, hashes to confirm them."""

    def __init__(self, length: int, hashes: np.ndarray, fingerprints: np.ndarray, item: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        self.length = length
        self.windows, first = np.unique(hashes[order], return_index=True)
        self.item_bounds = np.append(first, len(order))
        self.items = item[order]
        self.fingerprints = np.unique(fingerprints)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.fingerprints & np.uint64(0xFFFFF)] = True

    def occurrences(self, words: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """First words of the windows in the texts that are windows of an item, and which windows."""
        marks, grams = winnowed(words, self.length)
        marks = marks[self.seen[grams[marks] & np.uint64(0xFFFFF)]]
        marks = marks[among(self.fingerprints, grams[marks]) >= 0]
        span = self.length - gram_length(self.length)
        first = np.unique((marks[:, None] - np.arange(span + 1)).ravel())
        first = first[(first >= 0) & (first <= len(words.hashes) - self.length)]
        row = np.searchsorted(words.rows, first, "right")
        first = first[first + self.length <= words.rows[np.minimum(row, len(words.rows) - 1)]]
        total = np.zeros(len(first), np.uint64)
        for i in range(self.length):
            total = total * np.uint64(W._BASE) + words.hashes[first + i]
        window = among(self.windows, W.mixed(total))
        return first[window >= 0], window[window >= 0]

    def items_of(self, window: np.ndarray) -> np.ndarray:
        """Distinct items that hold any of the windows."""
        held = [self.items[self.item_bounds[w] : self.item_bounds[w + 1]] for w in np.unique(window)]
        return np.unique(np.concatenate(held))


def gram_length(window: int) -> int:
    """Words in a k-gram: about half a window, so that fingerprints are both sparse and telling."""
    return (window + 1) // 2


def among(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the values in the sorted known ones, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def winnowed(words: W.Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the k-grams that are smallest in some window of words, and all k-gram hashes."""
    k = gram_length(window)
    grams, whole = W.window_hashes(words, k)
    span = window - k + 1
    n = len(grams) - span + 1
    if n <= 0:
        return np.zeros(0, np.int64), grams
    least = grams[:n].copy()
    for i in range(1, span):
        np.minimum(least, grams[i : i + n], out=least)
    left = np.repeat(words.rows[1:], np.diff(words.rows))[:n] - np.arange(n)
    inside = left >= window
    chosen = np.zeros(len(grams), bool)
    for i in range(span):
        chosen[i : i + n] |= inside & (grams[i : i + n] == least)
    return np.flatnonzero(chosen), grams


def index_items(texts: pa.Array, window: int) -> list[WindowIndex]:
    """An index for each window length that the items need."""
    data, bounds = W.text_bytes(texts)
    words = W.find_words(data, bounds, W.ALPHANUMERIC, W.LOWERED_CODES)
    count = np.diff(words.rows)
    built = []
    for length in np.unique(np.minimum(count[count > 0], window)).tolist():
        fits = count >= window if length == window else count == length
        hashes, whole = W.window_hashes(words, length)
        item = words.row_of_word()
        at = np.flatnonzero(whole & fits[item[: len(hashes)]])
        marks, grams = winnowed(words, length)
        built.append(WindowIndex(length, hashes[at], grams[marks[fits[item[marks]]]], item[at]))
    return built


def index_blocks(benchmark: DataFrame, window: int, item_id: str, text: str, block_bytes: int) -> Iterator[tuple[list[WindowIndex], list[str]]]:
    """The indexes and item ids of one block after another; only hashes and ids reach the driver."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.coalesce(text, F.lit("")).alias("text")).filter("id IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = -(-size // block_bytes)

    def build(table: pa.Table) -> pa.Table:
        built = index_items(table.column("text").combine_chunks(), window), table.column("id").to_pylist()
        return pa.table({"packed": [pickle.dumps(built)]})

    spread = F.pmod(F.xxhash64("id", "text"), F.lit(max(1, blocks)))
    packed = items.withColumn("block", spread).groupBy("block").applyInArrow(build, "packed binary")
    for row in saved(packed, "benchmark-index").toLocalIterator():
        yield pickle.loads(row["packed"])


def _leaks(indexes: list[WindowIndex], ids: list[str], column: pa.Array) -> pa.Array:
    """For each text: its number of words, the runs of words hit, and the items that occur."""
    kind = pa.struct(
        {
            "n_words": pa.int64(),
            "hit_words": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
            "items": pa.list_(pa.string()),
        }
    )
    out = []
    for part in W.slices(column):
        words = W.find_words(*W.text_bytes(part), W.ALPHANUMERIC, W.LOWERED_CODES)
        rows = [{"n_words": n, "hit_words": [], "items": []} for n in np.diff(words.rows).tolist()]
        hit = np.zeros(len(words.hashes), bool)
        found: dict[int, list[np.ndarray]] = {}
        for index in indexes:
            first, window = index.occurrences(words)
            hit |= W.covered(first, index.length, len(hit))
            row = np.searchsorted(words.rows, first, "right") - 1
            cuts = np.flatnonzero(np.diff(row)) + 1
            for own, at in zip(np.split(window, cuts), np.append(0, cuts)):
                if len(own):
                    found.setdefault(int(row[at]), []).append(index.items_of(own))
        for row, items in found.items():
            own = hit[words.rows[row] : words.rows[row + 1]].astype(np.int8)
            edges = np.flatnonzero(np.diff(own, prepend=0, append=0)).tolist()
            rows[row]["hit_words"] = [{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2])]
            rows[row]["items"] = sorted({ids[i] for i in np.concatenate(items).tolist()})
        out.append(pa.array(rows, kind))
    return pa.concat_arrays(out) if out else pa.array([], kind)


def _leak_column(shared: Broadcast, text: Column) -> Column:
    @F.arrow_udf(HITS)
    def leaks(column: pa.Array) -> pa.Array:
        return _leaks(*shared.value, column)

    return leaks(text)


def merged_runs(runs: Column) -> Column:
    """Overlapping or touching runs joined, in order."""

    @F.arrow_udf("array<struct<start: bigint, stop: bigint>>")
    def merge(column: pa.Array) -> pa.Array:
        out = []
        for own in column.to_pylist():
            joined: list[dict[str, int]] = []
            for run in sorted(own or [], key=lambda r: r["start"]):
                if joined and run["start"] <= joined[-1]["stop"]:
                    joined[-1]["stop"] = max(joined[-1]["stop"], run["stop"])
                else:
                    joined.append(dict(run))
            out.append(joined)
        return pa.array(out, column.type)

    return merge(runs)


def hit_count(runs: Column) -> Column:
    """Words in the runs."""
    return F.aggregate(runs, F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["start"])


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``hit_words`` (runs of word places), ``contaminated``."""
    context = docs.sparkSession.sparkContext
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    blocks = index_blocks(benchmark, window, item_id, item_text, block_bytes)
    first, second = next(blocks, ([], [])), next(blocks, None)
    if second is None:
        found = named.select("doc_id", _leak_column(context.broadcast(first), F.col("text")).alias("leak"))
    else:
        found = _leaks_by_block(named, chain([first, second], blocks))
    return found.select(
        F.col("doc_id").alias(doc_id),
        "leak.n_words",
        hit_count(F.col("leak.hit_words")).alias("n_hit"),
        "leak.items",
        "leak.hit_words",
        (F.size("leak.items") > 0).alias("contaminated"),
    )


def _leaks_by_block(docs: DataFrame, blocks: Iterator[tuple[list[WindowIndex], list[str]]]) -> DataFrame:
    """``(doc_id, leak)``, with each block's finds saved before the next block is held in memory."""
    context = docs.sparkSession.sparkContext
    rows = saved(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    parts = []
    for n, block in enumerate(blocks):
        shared = context.broadcast(block)
        leaks = rows.select("row", _leak_column(shared, F.col("text")).alias("leak"))
        # The first block's part has every document, the others only those in which they occur.
        parts.append(saved(leaks if n == 0 else leaks.filter(F.size("leak.items") > 0), "leaks"))
        shared.destroy()
    merged = reduce(DataFrame.union, parts).groupBy("row").agg(
        F.first("leak.n_words").alias("n_words"),
        merged_runs(F.flatten(F.collect_list("leak.hit_words"))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("leak.items")))).alias("items"),
    )
    return rows.select("doc_id", "row").join(merged, "row").select("doc_id", F.struct("n_words", "hit_words", "items").alias("leak"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """The documents in which no benchmark window occurs, all columns kept."""
    context = docs.sparkSession.sparkContext
    clean = docs
    for n, block in enumerate(index_blocks(benchmark, window, item_id, item_text, block_bytes)):
        # What one block leaves is saved before the next one is held in memory.
        clean = saved(clean, "clean-documents") if n else clean
        clean = clean.filter(F.size(_leak_column(context.broadcast(block), F.col(text))["items"]) == 0)
    return clean
