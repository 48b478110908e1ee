"""The corpus operators on small made-up texts, against plain Python or an exact round trip."""

from __future__ import annotations

import gzip
import random
import re
from datetime import datetime, timezone
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece as library
from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm import decontamination, language, licenses, quality_rules, queries, sharding, simhash, url_rules, warc
from staylens.llm import sentencepiece as pieces
from staylens.llm.components import connected_components
from staylens.llm.statistics import text_statistics


@pytest.fixture(scope="module", autouse=True)
def shared_folder(spark, tmp_path_factory):
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))


def test_tokens_equal_the_library_for_short_and_chunked_texts(texts):
    random.seed(1)
    values = [None, "", " a", "aaaa" * 60, "Ünï €𝄞\n\n  x" * 9, "".join(random.choices("abe nst", k=400))]
    got = pieces.encode(texts(values), queries.piece_model(), chunk_chars=50, decoded=True).collect()
    model = library.SentencePieceProcessor(model_file=queries.piece_model())
    assert {r.doc_id: r.tokens for r in got} == {i: None if v is None else model.encode(v) for i, v in enumerate(values)}


def test_pipeline_tokens_turn_back_into_the_text(spark, odd_texts):
    got = {r.doc_id: r.decoded_crc32 for r in corpus_pipeline.tokenize(spark, odd_texts, "").collect()}
    assert got == {r.doc_id: None if r.text is None else crc32(r.text.encode()) for r in odd_texts.collect()}


def test_leaks_cover_windows_and_short_items(spark, texts):
    item = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([("a", item), ("b", "tiny item"), (None, "x"), ("c", None)], "item_id string, text string")
    docs = texts([f"so {item.upper()}!", "a tiny, item", item[:40], None, ""])
    rows = sorted(decontamination.find_leaks(docs, bench).collect())
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == [(12, 11, ["a"]), (3, 2, ["b"]), (8, 0, []), (0, 0, []), (0, 0, [])]


def leaks_in_plain_python(docs, items, window):
    """Per document: words, words hit and the items that occur, by comparing every window with every place."""

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    found = []
    for text in docs:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            asked = words(item)
            size = min(window, len(asked))
            for i in range(len(asked) - size + 1) if size and name is not None else ():
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == asked[i : i + size]:
                        hit |= set(range(at, at + size))
                        names.add(name)
        found.append((len(own), len(hit), sorted(names)))
    return found


@pytest.mark.parametrize("block_bytes", [16 << 20, 120])
def test_leaks_equal_comparing_all_windows(spark, texts, block_bytes):
    random.seed(6)
    few = ["the", "Rain", "in", "spain", "é7"]
    items = [(f"i{i}", " ".join(random.choices(few, k=random.choice([0, 2, 5, 9])))) for i in range(20)]
    items += [(None, "the rain"), ("i3", "in in in the the"), ("none", None)]
    docs = [" ".join(random.choices(few, k=random.randint(0, 60))) for _ in range(60)] + [None, "", "the"]
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_leaks(texts(docs), bench, window=5, block_bytes=block_bytes).orderBy("doc_id").collect()
    expected = leaks_in_plain_python(docs, items, 5)
    assert [(r.n_words, r.n_hit, r["items"]) for r in found] == expected
    clean = decontamination.drop_contaminated(texts(docs), bench, window=5, block_bytes=block_bytes).collect()
    assert {r.doc_id for r in clean} == {i for i, (_, hit, _) in enumerate(expected) if not hit}


def test_near_duplicates_link_chains_and_equal_texts(spark, odd_texts):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_texts).collect()}
    assert groups[8] == groups[7] == 7 and groups[0] == groups[1] == groups[2] == 0
    assert simhash.keep_one_of_each(odd_texts).count() == len(set(groups.values()))
    values = spark.createDataFrame([(0,), (3,), (15,), (1 << 40,), (7 << 50,)], "value bigint")
    found = {r.node: r.component for r in connected_components(simhash.link_fingerprints(values)).collect()}
    assert found == {3: 0, 15: 0, 1 << 40: 0}


def test_different_texts_stay_without_ids_or_with_equal_ones(spark):
    rows = [(None, "red fox runs"), (None, "old ship sails"), (None, "old ship sails"), (5, "tea and cake"), (5, "rain on tin"), (4, "rain on tin"), (None, "rain on tin")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], rows[1], rows[3], rows[5]]))


def test_statistics_of_odd_texts(texts):
    row = texts(["A b c\nA b c\n#x"]).select(text_statistics(F.col("text")).alias("s")).first().s
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (7, 8, 1, 1, 6)


def test_cutoffs_need_proof():
    rule = quality_rules.Rule("r", None, (2.0, 1.0))
    many, few = {("en", "r"): [(2000, 0), (0, 50), (0, 50)]}, {("en", "r"): [(20, 0), (0, 5), (0, 5)]}
    assert quality_rules.choose_cutoffs(many, [rule], 0.02, 0.95) == {"r": {"en": 1.0}}
    assert quality_rules.choose_cutoffs(few, [rule], 0.02, 0.95) == {"r": {}}
    assert quality_rules.binomial_tail(0, 10, 0.5) == pytest.approx(0.5**10)


def test_rules_drop_texts_that_mostly_repeat_themselves(spark, texts):
    docs = texts([None, "", "one two three four", "buy it now " * 30]).withColumn("lang", F.lit("en"))
    kept = quality_rules.keep_good(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_licence_places(texts):
    docs = texts(["MIT License, or the mit-license", None, "GNU General Public License version 3", "license mit"])
    found = licenses.find_notices(docs, {"named": licenses.PHRASES}).orderBy("doc_id").collect()
    assert [[(p.label, p.first_word) for p in r.named] for r in found] == [[("mit", 0), ("mit", 4)], [], [("gpl", 1)], []]


def notices_in_plain_python(text, templates):
    """Label and first word wherever all key phrases of a template stand in their places."""
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for template in templates:
        places = template.key_places()
        for begin in range(-min(first for first, _ in places), len(own)):
            if all(begin + first >= 0 and own[begin + first :][: len(key)] == key for first, key in places):
                found.append((template.label, begin))
    return found


def test_licence_notices_equal_trying_every_template_everywhere(spark, texts):
    rng = random.Random(8)
    templates = [*licenses.PHRASES, *licenses.NOTICES, *licenses.TAGS]
    parts = [t.wording for t in templates] + ["license", "public mit", "the", "free of charge", "SPDX-License-Identifier: GPL-3.0-or-later"]
    values = [None, "", "(" * 50]
    for _ in range(120):
        own = " ".join(rng.choices(parts, k=rng.randint(1, 8))).split(" ")
        values.append(rng.choice([" ", "\n// "]).join(word.upper() if rng.random() < 0.2 else word for word in own if rng.random() < 0.98))
    found = licenses.find_notices(texts(values), {"named": templates[:3], "noticed": templates[3:]}).collect()
    assert {r.doc_id: [(p.label, p.first_word) for p in [*r.named, *r.noticed]] for r in found} == {
        i: notices_in_plain_python(value, templates) for i, value in enumerate(values)
    }


def test_licence_templates_are_read_from_a_table(spark, texts):
    table = spark.createDataFrame([("own", "Free for (all) Uses.", ["for-all"]), ("none", "No\nuse!", None)], "label string, wording string, keys array<string>")
    templates = licenses.templates_in(table)
    assert templates == [licenses.Template("own", "free for all uses", ("for all",)), licenses.Template("none", "no use")]
    (row,) = licenses.find_notices(texts(["It is free for all. No use"]), {"mine": templates}).collect()
    assert [(p.label, p.first_word, p.share) for p in row.mine] == [("own", 2, 0.75), ("none", 5, 1.0)]


def test_languages_and_texts_without_letters(spark, odd_texts):
    rows = [(i, "the cat and the dog" if i % 2 else "der hund und die katze", "en" if i % 2 else "de") for i in range(40)]
    model = language.fit(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    told = odd_texts.select("doc_id", language.predict(model, F.col("text")).alias("p")).collect()
    assert {r.doc_id for r in told if r.p.lang == language.UNKNOWN} == {0, 1, 2, 4}


def test_language_weights_count_all_texts(spark):
    rows = [(i, f"word {'abcdefghij'[i % 10] * 3} {i % 7 * 'xyz'}", "en") for i in range(300)]
    model = language.fit(spark.createDataFrame(rows, "doc_id int, text string, lang string"), sample_rows=20)
    found = (language.gram_counts(pa.array([row[1] for row in rows])) > 0).sum(0)
    assert model.idf == pytest.approx(np.log(301 / (1 + found)) + 1)


def test_urls_follow_the_longest_rule(spark):
    rules = [*queries.SITE_RULES, *url_rules.UNWANTED]
    urls = ["http://A.example.NET/en/x?q", "http://a.net", "http://b.net/", "http://ads.b.com/", None, "net/"]
    rows = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string").coalesce(1), rules).collect()
    assert [r.judged.verdict for r in rows] == ["allow", "allow", "block", "block", "allow", "allow"]


def test_indexed_url_rules_equal_trying_every_rule(spark):
    rng = random.Random(3)
    names, paths = ["a", "ads", "example", "poker-room", "net", "org", "x9"], ["", "/", "/en", "/en/", "/en/b-c", "/fr/ads"]
    hosts = [".".join(rng.choices(names, k=rng.randint(1, 4))) for _ in range(60)]
    listed = [(host + rng.choice(["/", "/en/", "/en"]), rng.choice([url_rules.ALLOW, url_rules.BLOCK])) for host in hosts[:25]]
    table = spark.createDataFrame([*{site: (site, verdict) for site, verdict in listed}.values()] * 2, "site string, verdict string")
    rules = [*url_rules.site_rules_in(table), *url_rules.UNWANTED, url_rules.Rule("digits", url_rules.BLOCK, r"\d\.x")]
    urls = [f"https://{rng.choice(['', 'www.'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/en/', '#ads'])}" for _ in range(300)]
    urls += [None, "", "example.net/en/", "://", "http://ADS.net"]
    judged = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string").repartition(3), rules).collect()
    assert len(judged) == len(urls) and len({r.judged.rule for r in judged}) > 10
    for row in judged:
        fitting = [r for r in rules if re.search(r.pattern, row.host + row.path)]
        best = min(fitting, key=lambda r: (-r.rank, -len(r.name), r.name), default=None)
        assert (row.judged.rule, row.judged.verdict) == ((best.name, best.verdict) if best else (None, url_rules.ALLOW)), row.url


def test_site_rules_without_a_verdict_are_refused(spark):
    with pytest.raises(ValueError, match="1 rules lack"):
        url_rules.site_rules_in(spark.createDataFrame([("a.org/", "block"), ("b.org/", None)], "site string, verdict string"))


def test_captures_survive_record_headers_in_payloads(spark, tmp_path):
    tricky = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc"
    pages = spark.createDataFrame([(1, "http://a/\n", tricky), (2, None, tricky), (3, "u", None)], "page_id int, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    rows = {r.capture[13]: r for r in warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).collect()}
    assert rows["1"].response.block == tricky and rows["2"].response.record_type == "revisit"
    assert rows["2"].response.payload_bytes == len(tricky) and rows["3"].response.payload_bytes == 0


def test_every_record_has_the_mandatory_headers(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://a/", "x" * 900) for i in range(40)], "page_id int, url string, html string").coalesce(1)
    moment = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    warc.write_archives(pages, str(tmp_path / "w"), archive_bytes=24_000, written_at=moment)
    archives = [gzip.decompress(path.read_bytes()).decode() for path in (tmp_path / "w").glob("part-*.gz")]
    assert len(archives) == 4 and max(map(len, archives)) < 30_000
    records = [record for archive in archives for record in archive.split("WARC/1.1\r\n")[1:]]
    assert len(records) == 120
    for name in ("WARC-Type: ", "WARC-Record-ID: <urn:", "WARC-Date: 2024-05-06T07:08:09Z\r\n", "Content-Length: "):
        assert all(name in record for record in records)


def test_pages_without_ids_or_with_equal_ones_are_captures_of_their_own(spark, tmp_path):
    rows = [(None, "u", "a"), (None, "u", "b"), (7, "u", "c"), (7, "u", "d"), (8, "u", "a"), (9, "u", "a")]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = [(r.page_id, r.record_type, r.refers_to) for r in queries.archived_pages(spark, str(tmp_path)).collect()]
    whole = [(None, "response", None), (7, "response", None), (7, "response", None), (8, "response", None)]
    assert sorted(map(str, got)) == sorted(map(str, [*whole, (None, "revisit", 8), (9, "revisit", 8)]))


def test_shard_files_hold_whole_rows_in_ranges_of_slots(spark, texts, tmp_path):
    docs = texts([None, "", *(f"text {i}" for i in range(38))])
    sharding.write_shards(sharding.hilbert_shards(docs, ["doc_id"], 4, ["doc_id"]), str(tmp_path / "s"), slots_per_range=5)
    files = spark.read.parquet(str(tmp_path / "s")).withColumn("file", F.input_file_name())
    assert sorted(files.select("doc_id", "text").collect()) == sorted(docs.collect())
    spans = files.groupBy("file").agg(F.min("slot").alias("low"), F.max("slot").alias("high")).collect()
    assert len(spans) >= 8 and all(r.low // 5 == r.high // 5 for r in spans)


def test_document_shards_are_written_with_their_texts(spark, odd_texts, tmp_path):
    clashing = {name: F.lit(i) for i, name in enumerate(("shard", "Slot", "size", "text_crc32", "_part"))}
    docs = odd_texts.withColumns({"lang": F.lit("en"), "source": F.lit("web")} | clashing)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    shards = queries.curve_shards(spark, str(tmp_path))
    (folder,) = {name.split("/shard_=")[0] for name in shards.inputFiles()}
    assert sorted(spark.read.parquet(folder).select(*docs.columns).collect(), key=str) == sorted(docs.collect(), key=str)
    sums = {r.doc_id: r.text_crc32 for r in shards.collect()}
    assert sums == {r.doc_id: crc32((r.text or "").encode()) for r in docs.collect()}


def test_shards_are_even_and_empty_tables_stay_empty(spark, odd_texts):
    sizes = sharding.hilbert_shards(odd_texts, ["doc_id", "text"], 4, ["doc_id"]).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in sizes) == [2, 2, 3, 3]
    assert sharding.hilbert_shards(odd_texts.limit(0), ["doc_id"], 4, ["doc_id"]).count() == 0
