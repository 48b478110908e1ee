"""Score text quality with a sparse ensemble of readable rules.

Shallow trees over text statistics are fitted to labelled documents.  Every
path from a root to a node is a rule: a conjunction of comparisons.  A logistic
regression with a lasso penalty weighs the rules and drops most of them.  What
remains is compiled into one Spark expression over the statistics, so scoring
needs no model on the executors.

The model is fitted on at most about ``sample_rows`` labelled documents, drawn
by a hash of their id.  Scoring covers every document.  A null or empty text is
scored like any other, with all statistics 0.  With labels of one class only
the score is 1 or 0, without labels 0.5.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.statistics import text_statistics
from staylens.llm.tables import saved


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))


def features(s: Column) -> dict[str, Column]:
    """Ratios of text statistics that the rules compare; each is 0 for a text without words."""
    return {
        "words_log": F.log1p(s["n_words"]),
        "word_length": _ratio(s["word_chars"], s["n_words"]),
        "symbols": _ratio(s["n_symbols"], s["n_words"]),
        "marks": _ratio(s["n_marks"], s["n_words"]),
        "digits": _ratio(s["n_digits"], s["word_chars"]),
        "capitals": _ratio(s["n_upper"], s["word_chars"]),
        "repeated_words": _ratio(s["n_repeat_words"], s["n_words"]),
        "distinct_words": _ratio(s["n_distinct_words"], s["n_words"]),
        "repeated_lines": _ratio(s["n_dup_lines"], s["n_lines"]),
        "line_words": _ratio(s["n_words"], s["n_lines"]),
    }


Condition = tuple[str, str, float]


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctions of conditions ``(feature, "<=" or ">", threshold)``."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self, values: dict[str, Column]) -> Column:
        """The probability of label 1 as an expression over the features."""
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            total = total + F.when(holds(conditions, values), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(conditions: tuple[Condition, ...], values: dict[str, Column]) -> Column:
    met = F.lit(True)
    for name, sign, threshold in conditions:
        met = met & (values[name] <= threshold if sign == "<=" else values[name] > threshold)
    return met


def tree_rules(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """The path to every node below the root, read from a tree model's printed form."""
    found, path = set(), []
    for line in description.splitlines():
        step = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if step:
            depth = len(step[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(step[2])], step[3], float(step[4])))]
            found.add(tuple(condition for _, condition in path))
    return found


def labelled_sample(docs: DataFrame, labels: DataFrame, text: str, doc_id: str, label: str, rows: int) -> DataFrame:
    """Features and label of about ``rows`` labelled documents, chosen by a hash of the id."""
    known = labels.filter(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    share = min(1.0, rows / max(1, known.count()))
    drawn = F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)) < int(share * (1 << 20))
    # The sample holds about ``rows`` ids whatever the number of labels, so it can be broadcast.
    chosen = known.filter(drawn).select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label"))
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    measured = texts.select("_label", text_statistics(F.col("_text")).alias("_s"))
    return measured.select("_label", *[c.alias(n) for n, c in features(F.col("_s")).items()])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    label: str = "quality",
    sample_rows: int = 20_000,
    trees: int = 20,
    depth: int = 3,
    penalty: float = 0.002,
) -> RuleModel:
    """Learn a rule model from the labelled documents."""
    names = list(features(F.lit(None)))
    # All tasks look for the sample; once saved, it is small enough for two.
    sample = saved(labelled_sample(docs, labels, text, doc_id, label, sample_rows), "labelled-sample").coalesce(2).persist()
    try:
        classes = sorted(row[0] for row in sample.select("_label").distinct().collect())
        if len(classes) < 2:
            return RuleModel({(): 0.0, (0.0,): -50.0, (1.0,): 50.0}[tuple(classes)], ())
        forest = RandomForestClassifier(
            featuresCol="_x", labelCol="_label", numTrees=trees, maxDepth=depth, seed=11, minInstancesPerNode=5
        ).fit(VectorAssembler(inputCols=names, outputCol="_x").transform(sample))
        rules = sorted(tree_rules(forest.toDebugString, names))
        if not rules:
            good = sample.agg(F.avg("_label")).first()[0]
            return RuleModel(_logit(good), ())
        values = {name: F.col(name) for name in names}
        fired = sample.select("_label", *[holds(r, values).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
        weighed = LogisticRegression(
            featuresCol="_x", labelCol="_label", elasticNetParam=1.0, regParam=penalty, maxIter=60
        ).fit(VectorAssembler(inputCols=fired.columns[1:], outputCol="_x").transform(fired))
        weights = weighed.coefficients.toArray().tolist()
        return RuleModel(weighed.intercept, tuple((w, r) for w, r in zip(weights, rules) if w))
    finally:
        sample.unpersist()


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


def quality_score(model: RuleModel, text: Column) -> Column:
    """The probability, 0 to 1, that a text is good."""
    return model.score(features(text_statistics(text)))


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text", least: float = 0.5, **settings) -> DataFrame:
    """The documents that score at least ``least``, all columns kept."""
    return docs.filter(quality_score(fit(docs, labels, text, **settings), F.col(text)) >= least)
