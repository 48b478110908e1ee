"""Block or allow URLs by pattern rules that are looked up by their rarest word.

Every rule is a regular expression with the literal words it can't match
without.  Spark counts how often those words occur over all URLs, and each rule
is indexed under its rarest one.  The words of a URL then fetch the few rules
that could match, and only those run their expression.  A rule without a
literal word is tried on every URL.

A URL's host is what follows the first ``://``, its path runs up to ``?`` or
``#``.  A URL that is null or has no ``://`` has neither and is allowed unless a
rule without words fits.  Of the rules that fit, the highest rank wins, then
the longest name, then the first by name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_BETWEEN_WORDS = r"[^0-9a-z]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path together; ``words`` are lower-case words every match contains whole."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...] = ()
    rank: int = 0


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host and its subdomains, and for paths that begin like the site's: ``example.net/en/``."""
    host, slash, path = site.partition("/")
    closed = re.split(_BETWEEN_WORDS, f"{host}{slash}{path}".lower())[: None if site.endswith("/") else -1]
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(site)}", tuple(w for w in closed if w), rank=1)


UNWANTED_WORDS = {
    "advertising": ("ad", "ads", "adserver", "adservice", "adtech", "advert", "adverts", "banner", "banners", "popunder"),
    "tracking": ("analytics", "beacon", "clicktrack", "doubleclick", "pixel", "telemetry", "tracker", "tracking"),
    "gambling": ("bet", "betting", "bingo", "casino", "casinos", "jackpot", "lottery", "poker", "roulette", "slots"),
    "adult": ("adult", "camgirls", "escort", "escorts", "hentai", "nsfw", "porn", "porno", "sex", "xxx"),
    "fraud": ("malware", "phishing", "spam", "warez"),
}
"""Words that hosts of unwanted kinds are named for."""

UNWANTED = tuple(
    Rule(f"{word} host", BLOCK, rf"^[^/]*(?<![0-9a-z]){word}(?![0-9a-z])", (word,)) for words in UNWANTED_WORDS.values() for word in words
)
"""Hosts with one of those words between dots or hyphens."""


def site_rules_in(table: DataFrame) -> list[Rule]:
    """Site rules from rows of ``site`` and ``verdict``, such as a block list read from CSV.

    Repeated rows count once, and rows without a site or with another verdict are refused.
    The list is sent to every task, so it is for rules, not for a table of pages.
    """
    rows = table.select("site", "verdict").distinct().collect()
    wrong = [row for row in rows if not row.site or row.verdict not in (ALLOW, BLOCK)]
    if wrong:
        raise ValueError(f"{len(wrong)} rules lack a site or a verdict of {ALLOW} or {BLOCK}, the first is {wrong[0]}")
    return [site_rule(row.site, row.verdict) for row in sorted(rows)]


def host(url: Column) -> Column:
    upper, lower = (bytes(range(first, first + 26)).decode() for first in (65, 97))
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, lower)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def index_rules(urls: DataFrame, url: str, rules: Sequence[Rule]) -> dict[str, list[Rule]]:
    """Rules by their rarest word over all URLs; those without words under the empty string."""
    words = sorted({word for rule in rules for word in rule.words})
    found = F.array_intersect(
        F.split(F.lower(F.concat(host(F.col(url)), path(F.col(url)))), _BETWEEN_WORDS), F.array(*map(F.lit, words)).cast("array<string>")
    )
    counts = dict(urls.select(F.explode(found).alias("word")).groupBy("word").count().collect()) if words else {}
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        rarest = min(rule.words, key=lambda w: (counts.get(w, 0), w), default="")
        index.setdefault(rarest, []).append(rule)
    return index


def _best_rule(subject: str, index: dict[str, list[Rule]]) -> Rule | None:
    words = {"", *re.split(_BETWEEN_WORDS, subject.lower())}
    fits = [rule for word in words for rule in index.get(word, ()) if re.search(rule.pattern, subject)]
    return min(fits, key=lambda r: (-r.rank, -len(r.name), r.name), default=None)


def _judge(shared: Broadcast, subject: Column) -> Column:
    @F.arrow_udf("struct<rule: string, verdict: string, rank: int>")
    def judge(column: pa.Array) -> pa.Array:
        best = [_best_rule(value.as_py(), shared.value) for value in column]
        rows = [{"rule": r.name, "verdict": r.verdict, "rank": r.rank} if r else {"verdict": ALLOW} for r in best]
        return pa.array(rows, pa.struct({"rule": pa.string(), "verdict": pa.string(), "rank": pa.int32()}))

    return judge(subject)


def judge_urls(urls: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """All rows and columns with ``host``, ``path`` and ``judged``: the winning rule, its verdict and its rank."""
    shared = urls.sparkSession.sparkContext.broadcast(index_rules(urls, url, rules))
    parts = urls.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    return parts.withColumn("judged", _judge(shared, F.concat("host", "path")))
