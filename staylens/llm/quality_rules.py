"""Rules that drop poor documents, with cutoffs chosen under a risk guarantee.

Each rule rejects a document whose measured value lies above a cutoff.  Labelled
documents decide how strict a cutoff may be: in every stratum (such as a
language), at most ``max_false_rejection`` of good documents may be lost over
all rules, with probability ``confidence`` for all strata and rules at once.

For each stratum and rule the cutoffs are tried from the loosest to the
strictest.  An exact binomial test must show that the share of good documents
lost is below the rule's part of the allowance; the first failure ends the
sequence.  Testing in a fixed order needs no correction within a sequence, and
the error allowance is split evenly over all sequences (Bonferroni).  Of the
cutoffs that pass, the one that best separates bad from good is used, the
loosest on ties.

A stratum with too few good labelled documents to prove anything gets no
cutoff, so its documents all stay.  A null stratum counts as one of its own.
Without labels nothing is rejected.  Labels other than 0 and 1 are ignored.

``keep_good`` also drops texts that mostly repeat themselves, whatever the
labels say; the guarantee does not cover that fixed rule.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.statistics import text_statistics

NO_STRATUM = "\0none"


@dataclass(frozen=True)
class Rule:
    """Rejects where ``value(statistics)`` lies above a cutoff; cutoffs run from loose to strict."""

    name: str
    value: object
    cutoffs: tuple[float, ...]


def _share(part: str, whole: str):
    return lambda s: F.coalesce(s[part] / F.nullif(s[whole], F.lit(0)), F.lit(0.0))


RULES = (
    Rule("symbols_per_word", _share("n_symbols", "n_words"), (2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05)),
    Rule("repeated_words", _share("n_repeat_words", "n_words"), (0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)),
    Rule("repeated_lines", _share("n_dup_lines", "n_lines"), (0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)),
    Rule("capitals", _share("n_upper", "word_chars"), (0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)),
)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), exact; meant for k below the mean."""
    if k >= n:
        return 1.0
    if k >= n * p:
        return 1.0  # no evidence that the true share lies below p
    term = math.exp(
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    total = 0.0
    for i in range(k, -1, -1):
        total += term
        if term < total * 1e-17:
            break
        term *= i / (n - i + 1) * (1 - p) / p
    return min(1.0, total)


def choose_cutoffs(
    counts: dict[tuple[str, str], list[tuple[int, int]]],
    rules: Sequence[Rule],
    max_false_rejection: float,
    confidence: float,
) -> dict[str, dict[str, float]]:
    """Per rule, the cutoff of each stratum that has one.

    ``counts[stratum, rule][i]`` holds the good and the bad labelled documents
    whose value lies above exactly ``i`` of the cutoffs, which are the ``i`` strictest.
    """
    risk, error = max_false_rejection / len(rules), (1 - confidence) / max(1, len(counts))
    chosen: dict[str, dict[str, float]] = {rule.name: {} for rule in rules}
    for rule in rules:
        for (stratum, name), levels in counts.items():
            if name != rule.name:
                continue
            good, bad = (sum(level[i] for level in levels) for i in (0, 1))
            best = 0.0
            for i, cutoff in enumerate(rule.cutoffs, 1):
                lost, caught = (sum(level[j] for level in levels[-i:]) for j in (0, 1))
                if not good or binomial_tail(lost, good, risk) > error:
                    break
                gain = caught / max(1, bad) - lost / good
                if gain > best + 1e-12:
                    best, chosen[rule.name][stratum] = gain, cutoff
    return chosen


def _stratum(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(NO_STRATUM))


def fit_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    statistics: Column,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.02,
    confidence: float = 0.95,
    doc_id: str = "doc_id",
    label: str = "quality",
) -> dict[str, dict[str, float]]:
    """Choose cutoffs from all labelled documents; only counts per stratum, rule and level reach the driver."""
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).alias("_label"))
    measured = docs.select(F.col(doc_id).alias("_id"), _stratum(F.col(stratum)).alias("_stratum"), statistics.alias("_s"))
    levels = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            sum((rule.value(F.col("_s")) > c).cast("int") for c in rule.cutoffs).alias("level"),
        )
        for rule in rules
    ]
    rows = (
        measured.select("_id", "_stratum", F.array(*levels).alias("_levels"))
        .join(known, "_id")
        .select("_stratum", "_label", F.inline("_levels"))
        .groupBy("_stratum", "rule", "level")
        .agg(F.count_if(F.col("_label") == 1).alias("good"), F.count_if(F.col("_label") == 0).alias("bad"))
        .collect()
    )
    sizes = {rule.name: len(rule.cutoffs) + 1 for rule in rules}
    counts: dict[tuple[str, str], list[tuple[int, int]]] = {}
    for row in rows:
        own = counts.setdefault((row["_stratum"], row["rule"]), [(0, 0)] * sizes[row["rule"]])
        own[row["level"]] = (row["good"], row["bad"])
    return choose_cutoffs(counts, rules, max_false_rejection, confidence)


def rejected(
    statistics: Column, stratum: Column, cutoffs: dict[str, dict[str, float]], rules: Sequence[Rule] = RULES
) -> Column:
    """The names of the rules that reject a document."""
    hits = []
    for rule in rules:
        own = cutoffs.get(rule.name)
        if own:
            table = F.create_map(*[F.lit(x) for pair in sorted(own.items()) for x in pair])
            over = rule.value(statistics) > F.coalesce(table[_stratum(stratum)], F.lit(math.inf))
            hits.append(F.when(over, F.lit(rule.name)))
    return F.array_compact(F.array(*hits)) if hits else F.array().cast("array<string>")


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text", stratum: str = "lang", **limits) -> DataFrame:
    """The documents that no rule rejects and of whose words at most half are repeated, all columns kept."""
    statistics = text_statistics(F.col(text))
    cutoffs = fit_cutoffs(docs, labels, statistics, stratum, **limits)
    repetitive = 2 * statistics["n_repeat_words"] > statistics["n_words"]
    return docs.filter((F.size(rejected(statistics, F.col(stratum), cutoffs)) == 0) & ~repetitive)
