"""Group near-duplicate documents by SimHash fingerprints, missing no pair within the radius.

A document's fingerprint has 64 bits: each is the majority of that bit over the
hashes of its word shingles.  Documents whose fingerprints differ in at most
``radius`` bits are linked, and linked documents form groups.

Candidates come from covering locality-sensitive hashing (Pagh, 2016).  Each
bit position is given a non-zero vector of ``radius + 1`` bits.  For each such
vector there is a table that keeps only the positions whose own vector has an
odd inner product with it.  For any ``radius`` positions some table keeps none
of them, so two fingerprints within the radius agree in that table for certain.

Within a table's bucket no pairs are formed.  Two fingerprints within the
radius have a value half way between them, so each member of a bucket names all
values within half the radius that the table can't tell apart, and members that
name the same value are linked.  The work grows with the number of members, and
no value is named by more than a few dozen fingerprints.

Defined results: lower case is ASCII only.  A text of fewer words than a
shingle is one shingle; a text without words, null included, has fingerprint 0
and is linked like any other.  Repeated rows share a fingerprint and a group.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.components import connected_components
from staylens.llm.tables import free_name, saved

BITS = 64
HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 14


def fingerprint_of(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of one UTF-8 text."""
    words = text.lower().split()  # bytes: both know ASCII only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashed = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED))
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(hashed, np.uint64, n).view(np.uint8).reshape(n, 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        ones += np.unpackbits(hashes[at : at + _SHINGLES_AT_ONCE], axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of each text as a bigint."""

    @F.arrow_udf("bigint")
    def simhash(column: pa.Array) -> pa.Array:
        texts = column.cast(pa.large_string()).cast(pa.large_binary())
        return pa.array([fingerprint_of(value.as_py() or b"", shingle) for value in texts], pa.int64())

    return simhash(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """The bits that each table keeps; any ``radius`` bits are missing together from at least one."""
    vectors = (1 << (radius + 1)) - 1
    return [
        sum(1 << bit for bit in range(BITS) if (bit % vectors + 1 & table).bit_count() % 2)
        for table in range(1, vectors + 1)
    ]


def link_fingerprints(values: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``value`` exactly as all pairs within ``radius`` would."""
    if radius % 2 or radius < 0:
        raise ValueError("radius must be even: links go through the value half way")
    spark = values.sparkSession
    masks = covering_masks(radius)
    keys = F.array(*[F.struct(F.lit(i).alias("tab"), F.col("value").bitwiseAND(_signed(m)).alias("kept")) for i, m in enumerate(masks)])
    members = values.select("value", F.inline(keys))
    crowded = members.groupBy("tab", "kept").agg(F.min("value").alias("low"), F.max("value").alias("high")).filter("low <> high")
    near = members.join(crowded, ["tab", "kept"], "left_semi")
    flips = [
        (i, _signed(sum(1 << bit for bit in bits)))
        for i, mask in enumerate(masks)
        for n in range(radius // 2 + 1)
        for bits in combinations([bit for bit in range(BITS) if not mask >> bit & 1], n)
    ]
    # A few hundred rows that depend on the radius only.
    named = near.join(F.broadcast(spark.createDataFrame(flips, "tab int, flip bigint")), "tab")
    half_way = named.groupBy(F.col("value").bitwiseXOR(F.col("flip")).alias("middle")).agg(F.collect_set("value").alias("near"))
    return half_way.filter(F.size("near") > 1).select(F.explode("near").alias("a"), F.array_min("near").alias("b")).filter("a <> b")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Per document: ``doc_id``, ``simhash`` and ``component_id``, the smallest id in its group."""
    marked = saved(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("simhash")), "simhash")
    values = saved(marked.groupBy(F.col("simhash").alias("value")).agg(F.min("doc_id").alias("first")), "simhash-values")
    groups = connected_components(link_fingerprints(values, radius))
    rooted = values.join(groups, F.col("value") == F.col("node"), "left").select(
        "value", "first", F.coalesce("component", "value").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = saved(rooted.join(smallest, "root").select("value", "component_id"), "simhash-groups")
    return marked.join(found, F.col("simhash") == F.col("value"), "left").select("doc_id", "simhash", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """The document with the smallest id of each group, all columns kept.

    Every row is a document of its own, whether its id is missing or repeated.
    One without an id stays only if no document of its group has one.
    """
    number = free_name(docs, "_row")
    rows = saved(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col(number).alias("row"))
    groups = near_duplicates(rows.select(key.alias("_key"), F.col(text).alias("_text")), "_key", "_text", shingle, radius)
    kept = groups.filter("doc_id.row = component_id.row").select(F.col("doc_id.row").alias(number))
    return rows.join(kept, number, "left_semi").select(*docs.columns)
