"""Tell a text's language by its nearest centroid of TF-IDF n-gram vectors.

Runs of two and three bytes of the lower-cased text are counted in hashed
buckets, weighted by inverse document frequency and scaled to length 1.  Each
language has several centroids, found by clustering its labelled texts, because
one language holds several kinds of text.  A text gets the language of the
centroid with the largest cosine.  A text that lies further from its centroid
than nearly all labelled texts of that language is marked as an outlier.

Document frequencies are counted over all labelled texts.  The centroids are
fitted on about ``sample_rows`` of them, shared evenly over the languages;
predictions use every whole text.  A text that is null or has no
letter is ``und`` with score 0, and so is every text if nothing is labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm import words as W

BUCKETS = 2048
UNKNOWN = "und"
_BYTES = np.arange(256)
_ASCII_LETTER = (W.LOWERED >= 97) & (W.LOWERED <= 122)
_LETTERS = np.where(_ASCII_LETTER | (_BYTES >= 128), W.LOWERED, 32).astype(np.uint32)
"""Bytes in lower case, with a space for everything in ASCII that is no letter."""


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    """The language of each centroid."""
    least: np.ndarray
    """The cosine below which a text is an outlier, for each centroid."""


def gram_counts(column: pa.Array) -> np.ndarray:
    """Hashed counts of two- and three-byte runs, one row per text."""
    data, bounds = W.text_bytes(column)
    counts = np.zeros(len(column) * BUCKETS)
    letters = _LETTERS[data]
    row = np.repeat(np.arange(len(column), dtype=np.int64) * BUCKETS, np.diff(bounds))
    gap = letters == 32
    told = ~gap
    told[1:] |= ~gap[:-1]  # of several characters between words, the first stands for all
    letters, row = letters[told], row[told]
    if len(letters) < 3:
        return counts.reshape(-1, BUCKETS)
    code = letters[:-1] * np.uint32(256) + letters[1:]
    for size in (2, 3):
        if size == 3:
            code = code[:-1] * np.uint32(256) + letters[2:]
        whole = row[: len(code)] == row[size - 1 :]
        bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(21)
        counts += np.bincount((row[: len(code)] + bucket)[whole], minlength=len(counts))
    return counts.reshape(-1, BUCKETS)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Up to ``k`` unit centroids by cosine k-means, begun from vectors far from each other."""
    centroids = unit(vectors.mean(0, keepdims=True))
    for _ in range(min(k, len(vectors)) - 1):
        far = (vectors @ centroids.T).max(1).argmin()
        centroids = np.vstack([centroids, vectors[far]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = unit(np.stack([vectors[nearest == i].mean(0) for i in np.unique(nearest)]))
    return centroids


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts of the only column each bucket occurs; every task adds up its own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in W.slices(batch.column(0), W.BLOCK_BYTES, most_rows=512):
                found += (gram_counts(part) > 0).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(found)], ["bucket", "n"])

    counted = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    return np.array([row["n"] for row in sorted(counted.collect())])


def fit(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    sample_rows: int = 4000,
    clusters: int = 3,
    outliers: float = 0.002,
) -> LanguageModel | None:
    """Learn weights from all labelled texts and centroids from a sample of them, drawn by a hash of ``key``."""
    usable = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {row[0]: row[1] for row in usable.groupBy(lang).count().collect()}
    if not sizes:
        return None
    each = max(20, sample_rows // len(sizes))
    share = F.create_map(*[F.lit(x) for name, n in sorted(sizes.items()) for x in (name, each / n)])
    drawn = usable.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share[F.col(lang)] * (1 << 20))

    @F.arrow_udf("binary")
    def vector(column: pa.Array) -> pa.Array:
        return pa.array([gram_counts(column.slice(i, 1)).astype(np.float32).tobytes() for i in range(len(column))])

    rows = sorted(drawn.select(lang, vector(F.col(text))).toLocalIterator())
    if not rows:
        return None
    names = np.array([row[0] for row in rows])
    counts = np.stack([np.frombuffer(row[1], np.float32) for row in rows])
    idf = np.log((1 + sum(sizes.values())) / (1 + document_frequencies(usable.select(text)))) + 1
    vectors = unit(counts * idf)
    centroids, languages, least = [], [], []
    for name in np.unique(names):
        own = vectors[names == name]
        found = cluster(own, clusters)
        centroids.append(found)
        languages += [name] * len(found)
        least += [np.quantile((own @ found.T).max(1), outliers)] * len(found)
    return LanguageModel(idf, np.concatenate(centroids), np.array(languages), np.array(least))


def _has_letter(column: pa.Array) -> np.ndarray:
    data, bounds = W.text_bytes(column)
    found = W.sums_by_row(_ASCII_LETTER[data], bounds) > 0
    for i in np.flatnonzero(~found & (np.diff(bounds) > 0)):
        found[i] = any(map(str.isalpha, column[int(i)].as_py()))
    return found


def predict(model: LanguageModel | None, text: Column) -> Column:
    """A struct column: ``lang``, ``score`` (the cosine) and ``outlier``."""
    types = {"lang": pa.string(), "score": pa.float64(), "outlier": pa.bool_()}

    @F.arrow_udf("struct<lang: string, score: double, outlier: boolean>")
    def nearest(column: pa.Array) -> pa.Array:
        parts = []
        for part in W.slices(column, W.BLOCK_BYTES, most_rows=512):
            known = _has_letter(part) & (model is not None)
            names, score, outlier = np.full(len(part), UNKNOWN, object), np.zeros(len(part)), ~known
            if known.any():
                cosine = unit(gram_counts(part) * model.idf) @ model.centroids.T
                best = cosine.argmax(1)
                names = np.where(known, model.languages[best].astype(object), UNKNOWN)
                score = np.where(known, np.clip(cosine.max(1), 0, 1), 0)
                outlier = ~known | (score < model.least[best])
            parts.append({"lang": names, "score": score, "outlier": outlier})
        return W.struct_column(parts, types)

    return nearest(text)
