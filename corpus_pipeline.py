"""Turn raw documents into token ids for training, one stage after another.

Each stage is a function of ``(spark, docs, data_dir)`` over the documents that
the stage before it kept.  ``run`` writes every stage's result as Parquet under
the session's shared folder and reads it back for the next one, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import decontamination, quality_classifier, quality_rules, queries, sentencepiece, simhash
from staylens.llm.tables import saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the rule ensemble, trained on the labelled ones, holds for good."""
    return quality_classifier.keep_good(docs, queries.read(spark, data_dir, "labels"))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no rule with a certified cutoff rejects and that don't mostly repeat themselves."""
    return quality_rules.keep_good(docs, queries.read(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints lie within two bits."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, queries.read(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every remaining document, and a checksum of the text decoded from them."""
    return sentencepiece.encode(docs, queries.piece_model(), decoded=True)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_rule_breakers),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
