"""The corpus operators applied to the tables of one data folder.

Every function takes a session and the folder that holds ``<table>.parquet``,
and returns one row per document or page of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    decontamination,
    divergence,
    language,
    licenses,
    quality_classifier,
    quality_rules,
    search,
    secrets,
    sentencepiece,
    sharding,
    simhash,
    url_rules,
    warc,
)
from staylens.llm.statistics import text_statistics
from staylens.llm.tables import free_name, saved
from staylens.session import fresh_location


TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
"""Rows and bytes that Spark holds at once.  Its own defaults suit numbers; of long texts they fill memory."""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the folder; from here on the session handles texts in small batches."""
    for name, value in TEXT_SETTINGS.items():
        spark.conf.set(name, value)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, set aside from learning by a checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts behind the quality rules, whether a fixed rule fails, and whether a document stays."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    measured = docs.select("doc_id", "lang", text_statistics(F.col("text")).alias("s"))
    measured = saved(measured, "text-statistics")  # small rows, used to choose cutoffs and to apply them
    cutoffs = quality_rules.fit_cutoffs(measured, labels, F.col("s"))
    failed = (F.col("s.n_words") < 50) | (100 * F.col("s.n_repeat_words") > 50 * F.col("s.n_words"))
    rules = quality_rules.rejected(F.col("s"), F.col("lang"), cutoffs)
    return measured.select(
        "doc_id",
        *[f"s.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & (F.size(rules) == 0)).alias("kept"),
        rules.alias("rejected_by"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned without the documents held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality_classifier.fit(docs, labels.filter(~held_out()))
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), quality_classifier.quality_score(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, how many words, and of which items."""
    found = decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id in its group of near duplicates."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("simhash")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned without the documents held out."""
    docs = read(spark, data_dir, "documents")
    model = language.fit(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.predict(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.outlier")


SITE_RULES = (
    url_rules.site_rule("net/", url_rules.BLOCK),
    url_rules.site_rule("example.net/en/", url_rules.ALLOW),
    url_rules.site_rule("example.com/de/", url_rules.BLOCK),
    url_rules.site_rule("org/fr/", url_rules.ALLOW),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the longest site rule that fits or else by unwanted words in the host."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    judged = url_rules.judge_urls(pages, [*SITE_RULES, *url_rules.UNWANTED])
    site, other = (F.when(F.col("judged.rank") == rank, F.col("judged.rule")) for rank in (1, 0))
    return judged.select("page_id", "host", "path", site.alias("rule"), "judged.verdict", other.alias("unwanted"))


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents written to eight equal shards along a curve over language, source, size and id, and read back."""
    docs = read(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    size, checksum = (free_name(docs, name) for name in ("size", "text_crc32"))
    measured = docs.withColumns({size: (F.octet_length(text) + 1).cast("bigint"), checksum: F.crc32(text)})
    shard, slot = sharding.shard_columns(measured)
    sharded = sharding.hilbert_shards(measured, ["lang", "source", size, "doc_id"], 8, ["doc_id", checksum]).drop(size, checksum)
    location = fresh_location(spark, "shards")
    sharding.write_shards(sharded, location, shard, slot)
    return spark.read.schema(sharded.schema).parquet(location).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col(shard).alias("shard"),
        F.col(slot).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in each document, and where names stand."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = licenses.find_notices(docs, {"named": licenses.PHRASES, "noticed": [*licenses.NOTICES, *licenses.TAGS]})
    both = F.concat("named", "noticed")
    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"),
        F.array_max("named.first_word").alias("last_word"),
        licenses.labels(F.col("named")).alias("base_labels"),
        licenses.labels(both).alias("labels"),
        F.coalesce(F.array_max(both["share"]), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages written to WARC archives and read back, one row per capture."""
    location = fresh_location(spark, "warc")
    warc.write_archives(read(spark, data_dir, "pages"), location)
    captures = warc.assemble_captures(warc.read_records(spark, location))

    def key(name: str) -> Column:
        return warc.key_in_name(F.col(name)).cast("bigint")

    return captures.select(
        key("capture").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        key("response.refers_to").alias("refers_to"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials of a known form, and where strings that only look like some."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit(docs)).select("doc_id", "secrets")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *map(of_kind, ("assign", "access", "hex")),
        F.sha2(secrets.listed(known), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each source lies from every other source of its language, and which terms it favours."""
    return divergence.audit(read(spark, data_dir, "documents"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share the most telling words with each benchmark item."""
    return search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and a checksum of the text decoded from them."""
    tokens = sentencepiece.encode(read(spark, data_dir, "documents"), piece_model(), decoded=True)
    return tokens.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), "decoded_crc32", "tokens")
