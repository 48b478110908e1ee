"""Find credentials in texts: known forms by pattern, unknown ones by how random their characters run.

Three patterns find values assigned to words like ``password``, access keys with
a fixed beginning and long hexadecimal strings.  Other long runs of key
characters are judged by two Markov models over characters, one of random
strings and one of ordinary identifiers.  A run is a secret if the random model
explains its characters better by ``least_evidence``, the logarithm of the
likelihood ratio.

The models learn from samples that label themselves: what the patterns find is
random, and runs with at most two digits that no pattern finds are ordinary.
They are counted in at most about ``sample_rows`` texts, drawn by a hash;
finding covers every text as a whole.  All of it is Spark expressions, and only
the counts of character pairs reach the driver.

Defined results: positions count characters, and the end is exclusive.  A null
text has no spans.  Without any samples of a kind its model holds every
character for equally likely.  Runs that hold a find of a pattern are not
reported a second time.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MAY_ASSIGN = r"""[dtnyDTNY]["']?\x20*[:=]"""
"""The end of an assignment's word and its sign.  Most texts lack it, and it is found much faster."""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
"""Key characters that stand together, long enough to judge."""

KINDS = ("assign", "access", "hex", "random")
"""Kinds of spans, in the order in which those with equal starts are listed."""

CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_BLOCK = 500


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often its functions refer to it."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def running_totals(values: Column) -> Column:
    """Each place's sum of the values up to it.

    Arrays grow by copying, so long ones are summed in blocks, which are then put together.
    """
    nothing = F.array().cast("array<bigint>")

    def extended(done: Column, more: Column) -> Column:
        so_far = F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0).cast("bigint"))
        return F.concat(done, F.transform(more, lambda x: x + so_far))

    def summed(block: Column) -> Column:
        return F.aggregate(block, nothing, lambda done, x: extended(done, F.array(x)))

    def in_blocks(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(_BLOCK))
        blocks = F.transform(starts, lambda at: F.slice(whole, at, F.lit(_BLOCK)))
        return F.aggregate(blocks, nothing, lambda done, block: extended(done, summed(block)))

    return bound(values, in_blocks)


SPANS = "array<struct<start:bigint,stop:bigint,value:string>>"


def matches(text: Column, pattern: str, needed: str | None = None) -> Column:
    """Every match of a pattern, from left to right: ``start``, ``stop`` and ``value``.

    Only texts that hold the simpler pattern ``needed`` are searched for the other.
    """

    def sizes(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part).cast("bigint"))

    def placed(found: Column) -> Column:
        # A match begins after the texts between matches and the matches before it.
        before = F.concat(F.array(F.lit(0).cast("bigint")), sizes(found))
        starts = running_totals(F.zip_with(sizes(F.split(text, pattern, -1)), before, lambda a, b: a + b))
        spans = F.zip_with(
            starts,
            found,
            lambda start, value: F.struct(start.alias("start"), (start + F.length(value)).alias("stop"), value.alias("value")),
        )
        return F.filter(spans, lambda span: span["value"].isNotNull())

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(needed or pattern), bound(found, placed)).otherwise(F.array().cast(SPANS))


def known_forms(text: Column) -> dict[str, Column]:
    """What the patterns find, by kind."""
    assigned = F.filter(matches(text, ASSIGNED, MAY_ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGNED, 2)) >= 6)
    return {"assign": assigned, "access": matches(text, ACCESS_KEY), "hex": matches(text, HEXADECIMAL)}


def other_runs(text: Column) -> Column:
    """Long runs of key characters that are neither assigned nor hold a find of another pattern."""
    # Where a text may assign something, assignments are matched too and so pass over their values.
    beside = matches(text, f"{ASSIGNED}|(?-i){RUN}", RUN)
    runs = F.when(text.rlike(MAY_ASSIGN), beside).otherwise(matches(text, RUN))
    return F.filter(runs, lambda m: ~m["value"].rlike(f"{ASSIGNED}|(?-i){ACCESS_KEY}|{HEXADECIMAL}"))


def _pairs(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda at: F.substring(value, at, F.lit(2)))


@dataclass(frozen=True)
class CharacterModels:
    """For each pair of characters, how much it speaks for a random string; pairs run in the order of ``CHARACTERS``."""

    evidence: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """The logarithm of the likelihood ratio of a string of two or more key characters."""
        weights = F.split(F.lit(" ".join(f"{x:.6g}" for x in self.evidence)), " ").cast("array<double>")
        letters = F.lit(CHARACTERS)

        def place(pair: Column) -> Column:
            first, second = (F.instr(letters, F.substring(pair, at, 1)) for at in (1, 2))
            return (first - 1) * len(CHARACTERS) + second - 1

        return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(weights, place(pair)))


def transition_evidence(random: dict[str, int], ordinary: dict[str, int], unseen: float = 0.1) -> CharacterModels:
    """Compare how often each character follows another; ``unseen`` of every probability is shared out evenly."""

    def probability(counts: dict[str, int]) -> dict[str, float]:
        even, chances = 1 / len(CHARACTERS), {}
        for first in CHARACTERS:
            total = sum(counts.get(first + second, 0) for second in CHARACTERS)
            for second in CHARACTERS:
                seen = counts.get(first + second, 0) / total if total else even
                chances[first + second] = (1 - unseen) * seen + unseen * even
        return chances

    one, other = probability(random), probability(ordinary)
    return CharacterModels(tuple(math.log(one[pair] / other[pair]) for pair in one))


def fit(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", sample_rows: int = 10_000) -> CharacterModels:
    """Learn random strings from about ``sample_rows`` texts and ordinary ones, which are common, from a tenth of them."""
    share = min(1.0, sample_rows / max(1, docs.count())) * (1 << 20)
    drawn = docs.select(F.pmod(F.xxhash64(doc_id, text), F.lit(1 << 20)).alias("place"), F.coalesce(text, F.lit("")).alias("text"))
    found = F.flatten(F.array(*known_forms(F.col("text")).values()))["value"]
    # Of an assignment only the value is a sample; the other patterns find nothing else.
    values = F.transform(found, lambda v: F.regexp_extract(v, r"[A-Za-z0-9+/_=-]+$", 0))
    runs = F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{6,}"), F.lit(0))
    plain = F.filter(F.array_except(runs, values), lambda v: F.length(F.translate(v, "0123456789", "")) >= F.length(v) - 2)

    def count_pairs(strings: Column, part: float) -> dict[str, int]:
        pairs = F.flatten(F.transform(F.filter(strings, lambda v: F.length(v) > 1), _pairs))
        counted = drawn.filter(F.col("place") < int(share * part)).select(F.explode(pairs).alias("pair")).groupBy("pair").count()
        return dict(counted.collect())  # at most one row for each pair of characters

    return transition_evidence(count_pairs(values, 1), count_pairs(plain, 0.1))


def find_secrets(docs: DataFrame, models: CharacterModels, text: str = "text", least_evidence: float = 5.0) -> DataFrame:
    """All columns and ``secrets``, an array of ``start``, ``kind`` and ``stop``, by start and then in the order of ``KINDS``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = known_forms(whole) | {"random": F.filter(other_runs(whole), lambda m: models.score(m["value"]) >= least_evidence)}

    def numbered(n: int, kind: str) -> Column:
        return F.transform(spans[kind], lambda m: F.struct(m["start"].alias("start"), F.lit(n).alias("kind"), m["stop"].alias("stop")))

    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.flatten(F.array(*[numbered(n, kind) for n, kind in enumerate(KINDS)])))
    return docs.withColumn(
        "secrets",
        F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["stop"].alias("stop"))),
    )


def listed(spans: Column) -> Column:
    """The spans as text: ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
