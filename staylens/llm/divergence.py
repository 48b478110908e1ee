"""Compare the word use of every two sources of a language, and each source with its language.

Each source's term frequencies, with ``SMOOTHING`` added to every count, become
shares in units of a billionth.  Two shares ``p`` and ``q`` of a term diverge by
``(p - q)² / (p + q)``, rounded down; the sum over all terms is the divergence
of two sources (triangular discrimination).  All arithmetic is in integers, so
results don't depend on the order of work.

Comparing all sources over all terms fills a cube: source by source by term.
It is cut into cells, each a block of sources against a block of sources over a
block of terms.  A cell gets the two slices of the frequency table that it
needs, copied to every cell along the third axis, and returns partial
divergences, which are then added up along the terms.  The size of a cell is
fixed, whatever the size of the corpus.

Defined results: null columns count as empty text.  Terms are runs of ASCII
letters and of any characters beyond ASCII, with A to Z in lower case.  A source
without terms is compared like any other.  If no term of a language is frequent
enough, all its divergences are 0.  An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.tables import join_spread, saved

UNIT = 1_000_000_000
SMOOTHING = 2

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
"""Each byte in lower case, with a space for everything in ASCII that is no letter."""
_TEXT_BLOCK = 1 << 20
_HELD_TERMS = 200_000


def terms_in_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, about a megabyte of it at a time."""
    at = 0
    while at < len(text):
        part = text[at : at + _TEXT_BLOCK].translate(_LETTERS)
        if at + len(part) < len(text) and (end := part.rfind(b" ")) > 0:
            part = part[:end]
        elif at + len(part) < len(text):  # a term longer than a block
            rest = text[at:].translate(_LETTERS)
            part = rest[: end if (end := rest.find(b" ", len(part))) >= 0 else len(rest)]
        yield part.split()
        at += len(part)


def term_counts(texts: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: how many texts hold it (``docs``), and how often (``n``).

    Tasks add up their own texts before anything is shuffled.
    """
    schema = pa.schema({"lang": pa.string(), "source": pa.string(), "term": pa.string(), "docs": pa.int64(), "n": pa.int64()})

    def packed(docs: dict, times: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), counted in times.items():
            if not counted:
                continue
            held = docs[lang, source]
            columns = [[lang] * len(counted), [source] * len(counted)]
            terms = pa.array(list(counted), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), terms, pa.array([held[t] for t in counted]), pa.array(list(counted.values()))], schema=schema
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, times = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                key, own = (lang, source), set()
                for terms in terms_in_blocks(text.encode()):
                    times[key].update(terms)
                    own.update(terms)
                docs[key].update(own)
            if sum(map(len, times.values())) > _HELD_TERMS:
                yield from packed(docs, times)
                docs.clear(), times.clear()
        yield from packed(docs, times)

    counted = texts.mapInArrow(count, "lang string, source string, term string, docs bigint, n bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A count's smoothed share of a total over ``terms`` terms, from 1 to about a billion."""
    whole = F.nullif(total + SMOOTHING * terms, F.lit(0).cast("bigint"))
    scaled = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + F.coalesce(F.call_function("div", scaled, whole.cast("decimal(20,0)")), F.lit(0).cast("bigint"))


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def compare_cell(key: tuple, cell: pa.Table, sources_per_block: int) -> pa.Table:
    """Partial divergences of the pairs of sources that one cell owns.

    Rows with a place give a term's share; the one without, the share of all terms that a source lacks.
    """
    lang, low, high, _ = (value.as_py() for value in key)
    number, place, value, width = (cell.column(name).to_numpy() for name in ("number", "place", "share", "width"))
    lacking = place < 0
    sources, first = np.unique(number[lacking], return_index=True)
    shares = np.repeat(value[lacking][first][:, None], width[lacking][0], axis=1)
    shares[np.searchsorted(sources, number[~lacking]), place[~lacking]] = value[~lacking]
    ones, others, sums = [], [], []
    for i in np.flatnonzero(sources // sources_per_block == low):
        js = np.flatnonzero((sources // sources_per_block == high) & (sources > sources[i]))
        p, q = shares[i], shares[js]
        ones.append(np.full(len(js), sources[i]))
        others.append(sources[js])
        sums.append(((p - q) ** 2 // (p + q)).sum(1))
    columns = [np.concatenate(parts).astype(np.int64) for parts in (ones, others, sums)]
    return pa.table({"lang": pa.array([lang] * len(columns[0]), pa.string()), "one": columns[0], "other": columns[1], "value": columns[2]})


def _blocks(n: Column, size: int) -> Column:
    return F.greatest(F.ceil(n / size), F.lit(1)).cast("bigint")


def audit(
    docs: DataFrame,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
    least_docs: int = 10,
    top_terms: int = 10,
    sources_per_block: int = 16,
    terms_per_block: int = 2048,
) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` ranks all other sources of the language by divergence, part
    ``term`` the ``top_terms`` terms that the source uses more than its language
    does.  Terms in fewer than ``least_docs`` texts of a language are left out.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = saved(term_counts(texts), "term-counts")

    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).filter(F.col("docs") >= least_docs)
    kept = saved(kept.drop("docs"), "kept-terms")
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    block = F.pmod(F.xxhash64("term"), _blocks(F.col("terms"), terms_per_block)).alias("block")
    within = Window.partitionBy("lang", "block").orderBy("term")
    placed = join_spread(kept, sizes, "lang").select("lang", "term", "lang_n", block).withColumn("place", F.row_number().over(within) - 1)
    known = saved(counts.drop("docs").join(placed, ["lang", "term"]), "known-terms")

    totals = known.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    every = Window.partitionBy("lang")
    sources = (
        texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0)
        .withColumn("number", (F.row_number().over(every.orderBy("source")) - 1).cast("bigint"))
        .withColumn("source_blocks", _blocks(F.count(F.lit(1)).over(every), sources_per_block))
    )
    sources = saved(sources, "sources")
    shares = known.join(sources, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("terms")))

    widths = known.groupBy("lang", "block").agg((F.max("place") + 1).alias("width"))
    lacking = sources.join(widths, "lang", "left").na.fill(0, ["block", "width"]).select(
        "lang", "number", "source_blocks", "block", F.lit(-1).alias("place"),
        share(F.lit(0).cast("bigint"), F.col("total"), F.col("terms")).alias("share"), "width",
    )
    slices = shares.select("lang", "number", "source_blocks", "block", "place", "share", F.lit(0).alias("width")).union(lacking)
    own = F.expr(f"number div {sources_per_block}")
    copied = slices.withColumn("against", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("source_blocks") - 1)))
    cells = copied.groupBy("lang", F.least(own, "against").alias("low"), F.greatest(own, "against").alias("high"), "block")

    def compare(key: tuple, cell: pa.Table) -> pa.Table:
        return compare_cell(key, cell, sources_per_block)

    partial = cells.applyInArrow(compare, "lang string, one bigint, other bigint, value bigint")
    pairs = partial.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = F.array(F.struct(F.col("one").alias("number"), F.col("other").alias("beside")), F.struct(F.col("other").alias("number"), F.col("one").alias("beside")))
    names = sources.select("lang", "number", "source")
    listed = (
        pairs.select("lang", "value", F.inline(both))
        .join(names, ["lang", "number"])
        .join(names.select("lang", F.col("number").alias("beside"), F.col("source").alias("item")), ["lang", "beside"])
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )

    usual = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    telling = shares.withColumn("usual", usual).filter(F.col("share") > F.col("usual"))
    terms = telling.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap(F.col("share"), F.col("usual")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return listed.select("*", rank).union(terms.select("*", rank).filter(F.col("rank") <= top_terms))
