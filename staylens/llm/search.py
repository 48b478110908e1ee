"""Rank documents for queries by their terms, reading few texts a second time.

The index holds no lists of documents per term but signatures.  Each document
enters its terms, and how often they occur in steps, into a Bloom filter.  The
filters of about a thousand documents are stored bit by bit: one bitmap over
the documents for each bit of the filter.  For a term of a query the bitmaps of
its bits are intersected, which gives every document that holds the term and a
few that don't.  Added up with the terms' weights, these bitmaps bound every
document's score from above.

First the documents with the highest bounds are scored from their texts.  Their
scores show what a document must reach, and every document whose bound reaches
it is then scored as well.  The result equals scoring all documents.

A term's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for ``N`` documents
with terms, of which ``df`` hold it.  A term that occurs ``tf`` times adds its
weight times ``10⁹ tf div (1000 tf + 12 m)``, where ``m`` is 75 for an empty
document and 100 for one of average length.

Queries are worked through in blocks of bounded size, one after another.

Defined results: a null text has no terms.  Terms are runs of ASCII letters and
digits and of any characters beyond ASCII, with A to Z in lower case.  Only
scores above 0 count; equal scores are ordered by the document's id.  Each row is a
document of its own.  Repeated queries are answered once; texts that share an id
are queries of their own, all ranked under it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm import words as W
from staylens.llm.tables import saved

STEPS = np.array([1, 2, 3, 4, 5, 7, 10, 15, 25, 50])
"""A term enters a filter once for each of these numbers that it occurs at least as often as."""
BITS_PER_ENTRY = 16
DOCS_PER_BLOCK = 1024
_MOST_ENTRIES = 1 << 16
"""Filters grow up to this many entries.  In longer texts more terms seem present, which only raises bounds."""
_FIELD = (1 << 21) - 1
_HIGHEST = 1_000_000
"""No number of occurrences adds more than this times a term's weight."""


def term_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the hashes of its terms, repeats included."""
    for part in W.slices(column):
        words = W.find_words(*W.text_bytes(part), W.ALPHANUMERIC, W.LOWERED_CODES)
        yield from np.split(words.hashes, words.rows[1:-1])


def filter_bits(hashes: np.ndarray, step: np.ndarray | int, width: int) -> np.ndarray:
    """The three bits that each term sets for a step, one row per bit."""
    entries = W.mixed(hashes + np.asarray(step, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.stack([((entries >> np.uint64(21 * i) & np.uint64(_FIELD)) * np.uint64(width) >> np.uint64(21)).astype(np.int64) for i in range(3)])


def saturation(times: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + 12 * m)


def signature_blocks(docs: DataFrame) -> DataFrame:
    """The index of ``(key, text)``: one row for about a thousand documents of like size."""
    schema = pa.schema({"keys": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "width": pa.int32(), "bitmaps": pa.binary()})

    def packed(size: int, held: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        width = BITS_PER_ENTRY << size
        bits = np.zeros((width, len(held)), bool)
        for i, (_, _, terms, steps) in enumerate(held):
            bits[filter_bits(terms, steps, width), i] = True
        row = {"keys": [h[0] for h in held], "lengths": [h[1] for h in held], "width": width, "bitmaps": np.packbits(bits, axis=1).tobytes()}
        return pa.RecordBatch.from_pylist([row], schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for key, hashes in zip(batch.column("key").to_pylist(), term_hashes(batch.column("text"))):
                terms, times = np.unique(hashes, return_counts=True)
                reached = np.searchsorted(STEPS, times, "right")
                steps = np.arange(reached.sum()) - np.repeat(np.cumsum(reached) - reached, reached)
                size = int(max(4, min(len(steps), _MOST_ENTRIES)) - 1).bit_length()
                own = held.setdefault(size, [])
                own.append((key, len(hashes), np.repeat(terms, reached), steps))
                if len(own) >= max(8, DOCS_PER_BLOCK >> max(0, size - 9)):
                    yield packed(size, held.pop(size))
        for size, own in held.items():
            yield packed(size, own)

    return docs.mapInArrow(index, "keys array<bigint>, lengths array<bigint>, width int, bitmaps binary")


@dataclass(frozen=True)
class Queries:
    """A block of queries: ``weights[i, j]`` is the weight of term ``j`` in query ``i``, repeats included."""

    ids: list
    terms: np.ndarray
    weights: np.ndarray
    docs: int
    words: int

    def lengths(self, n: np.ndarray) -> np.ndarray:
        """Each document's ``m``, which grows with its length."""
        return np.array([75 + 25 * x * self.docs // self.words for x in np.asarray(n).tolist()], np.int64)

    def bounds(self, n: np.ndarray, bitmaps: np.ndarray) -> np.ndarray:
        """An upper bound for the score of every query and document of one block."""
        m, width = self.lengths(n), len(bitmaps)
        total, below = np.zeros((len(self.ids), len(n))), np.zeros(len(n))
        held, present = np.arange(len(self.terms)), np.uint8(255)
        for step in range(len(STEPS)):
            one, two, three = filter_bits(self.terms[held], step, width)
            present = bitmaps[one] & bitmaps[two] & bitmaps[three] & present
            some = present.any(axis=1)
            held, present = held[some], present[some]
            if not len(held):
                break
            most = saturation(STEPS[step + 1] - 1, m) if step + 1 < len(STEPS) else np.full(len(n), _HIGHEST)
            docs = np.unpackbits(present, axis=1, count=len(n)).astype(np.float64)
            total += self.weights[:, held] @ docs * (most - below)  # integers below 2**53: exact
            below = most
        return total

    def scores(self, hashes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """The exact scores of one document for the chosen queries."""
        terms, times = np.unique(hashes, return_counts=True)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        parts = saturation(times[known], self.lengths([len(hashes)]))
        return self.weights[np.ix_(chosen, at[known])].astype(np.int64) @ parts


def _query_blocks(queries: DataFrame, block_queries: int) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """The queries' ids, and for each term of each query its hash and how often it occurs.

    A block of about ``block_queries`` of them reaches the driver at a time, as numbers.
    """

    @F.arrow_udf("array<bigint>")
    def hashed(column: pa.Array) -> pa.Array:
        return pa.array([h.view(np.int64) for h in term_hashes(column)], pa.list_(pa.int64()))

    blocks = -(-queries.count() // block_queries)
    spread = F.pmod(F.xxhash64("id", "text"), F.lit(max(1, blocks)))
    terms = saved(queries.select("id", spread.alias("block"), hashed(F.col("text")).alias("terms")), "query-terms")
    for block in range(blocks):
        rows = terms.filter((F.col("block") == block) & (F.size("terms") > 0)).select("id", "terms").collect()
        if rows:
            own = [np.unique(np.array(row["terms"], np.int64).view(np.uint64), return_counts=True) for row in rows]
            query = np.repeat(np.arange(len(own)), [len(terms) for terms, _ in own])
            yield [row["id"] for row in rows], query, *map(np.concatenate, zip(*own))


def _document_frequencies(texts: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many texts hold each of the sorted terms; tasks add up their own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms), np.int64)
        for batch in batches:
            for hashes in term_hashes(batch.column(0)):
                own = np.unique(hashes)
                at = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
                found[at[terms[at] == own]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(terms))), pa.array(found)], ["term", "n"])

    rows = texts.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    return np.array([row["n"] for row in sorted(rows)])


def _bitmaps(row: dict) -> np.ndarray:
    return np.frombuffer(row["bitmaps"], np.uint8).reshape(row["width"], -1)


def _best_bounds(index: DataFrame, shared: Broadcast, k: int) -> DataFrame:
    """The ``k`` documents with the highest bounds of each query: ``(query, key)``."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        bounds, keys = np.zeros((len(queries.ids), 0)), np.zeros((len(queries.ids), 0), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                bounds = np.hstack([bounds, queries.bounds(row["lengths"], _bitmaps(row))])
                keys = np.hstack([keys, np.broadcast_to(np.array(row["keys"]), (len(keys), len(row["keys"])))])
                top = np.argsort(-bounds, axis=1, kind="stable")[:, :k]
                bounds, keys = np.take_along_axis(bounds, top, 1), np.take_along_axis(keys, top, 1)
        query, place = np.nonzero(bounds)
        columns = [query, keys[query, place], bounds[query, place]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query", "key", "bound"])

    found = index.mapInArrow(best, "query bigint, key bigint, bound double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound"), "key"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query", "key")


def _within_reach(index: DataFrame, shared: Broadcast, least: np.ndarray) -> DataFrame:
    """Every document whose bound reaches the score needed for some query: ``(key, queries)``."""

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                near = shared.value.bounds(row["lengths"], _bitmaps(row)) >= least[:, None]
                docs = np.flatnonzero(near.any(axis=0))
                queries = pa.array([np.flatnonzero(near[:, i]) for i in docs], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(np.array(row["keys"], np.int64)[docs]), queries], ["key", "queries"])

    return index.mapInArrow(reach, "key bigint, queries array<bigint>")


def _scored(docs: DataFrame, candidates: DataFrame, shared: Broadcast) -> DataFrame:
    """``(query, doc_id, score)`` of the candidates ``(key, queries)``, from their texts."""

    @F.arrow_udf("array<struct<query: bigint, score: bigint>>")
    def score(texts: pa.Array, queries: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"query": pa.int64(), "score": pa.int64()}))
        out = []
        for hashes, own in zip(term_hashes(texts), queries.to_pylist()):
            chosen = np.array(own)
            out.append([{"query": q, "score": s} for q, s in zip(own, shared.value.scores(hashes, chosen).tolist()) if s > 0])
        return pa.array(out, kind)

    return docs.join(candidates, "key").select("doc_id", F.inline(score("text", "queries")))


def _best(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    block_queries: int = 256,
) -> DataFrame:
    """The ``k`` documents with the highest scores for each query: ``(query_id, rank, doc_id, score)``."""
    spark = docs.sparkSession
    # Documents that share a key are scored together; that costs a little work and changes no result.
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("key"))
    index = saved(signature_blocks(keyed.select("key", "text")), "signatures")
    n = F.explode("lengths").alias("n")
    size = index.select(n).agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("words")).first()
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).distinct()
    kind = asked.schema["id"].dataType.simpleString()
    results = []
    for ids, query, terms, times in _query_blocks(asked, block_queries) if size["words"] else ():
        known, term = np.unique(terms, return_inverse=True)
        held = _document_frequencies(keyed.select("text"), known).tolist()
        weight = np.array([floor(1000 * log((2 * size["docs"] + 2) / (2 * df + 1))) for df in held])
        weights = np.zeros((len(ids), len(known)))
        weights[query, term] = times * weight[term]
        shared = spark.sparkContext.broadcast(Queries(ids, known, weights, size["docs"], size["words"]))

        first = _best_bounds(index, shared, k).groupBy("key").agg(F.collect_list("query").alias("queries"))
        reached = _best(_scored(keyed, saved(first, "first-candidates"), shared), k).filter(F.col("rank") == k)
        least = np.ones(len(ids))
        for row in reached.select("query", "score").collect():  # one number for each query of the block
            least[row["query"]] = row["score"]
        near = _within_reach(index, shared, least).groupBy("key").agg(F.first("queries").alias("queries"))
        best = saved(_best(_scored(keyed, saved(near, "candidates"), shared), k), "ranked")
        names = spark.createDataFrame(list(enumerate(ids)), f"query bigint, id {kind}")
        results.append(saved(best.join(names, "query").select(F.col("id").alias(query_id), "rank", "doc_id", "score"), "answers"))
        shared.destroy()
    if not results:
        return asked.select(F.col("id").alias(query_id)).join(keyed.select("doc_id"), F.lit(False)).select(
            query_id, F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("bigint").alias("score")
        )
    whole = results[0]
    for more in results[1:]:
        whole = whole.union(more)
    return whole
