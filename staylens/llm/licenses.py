"""Find licence notices in texts with Spark expressions only.

A template is the wording of a notice with key phrases that must be present.
The words of all key phrases form a small vocabulary, whose document
frequencies Spark counts over the whole corpus.  Each template is then indexed
under its two rarest words with their places in the wording.  The indexed words
of a text fetch the templates that hold them, each with the place where the
notice would begin; places that both words agree on are candidates.  Only there
the key phrases are compared.  As every notice holds all words of its key
phrases, none is missed, and a text without indexed words costs the same
however many templates there are.

All of this happens within a text's own row, so no text is shuffled and no text
or licence is too frequent.  Words are runs of ASCII letters and digits and of
any characters beyond ASCII, in lower case.  A null text has no words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``wording`` in lower-case words; ``keys`` are phrases of it that must stand in their places."""

    label: str
    wording: str
    keys: tuple[str, ...] = ()

    def key_places(self) -> list[tuple[int, list[str]]]:
        words = self.wording.split()
        found = []
        for key in self.keys or (self.wording,):
            own = key.split()
            found.append((next(i for i in range(len(words)) if words[i : i + len(own)] == own), own))
        return found

    def key_words(self) -> dict[str, int]:
        """Words of the key phrases with their first place in the template."""
        places: dict[str, int] = {}
        for first, words in self.key_places():
            for i, word in enumerate(words):
                places.setdefault(word, first + i)
        return places


PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)
"""Names of licences as they are mentioned."""

NOTICES = (
    Template("agpl", "affero general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification", ("redistribution and use", "binary forms")),
    Template("cc-by", "licensed under cc by", ("under cc by",)),
    Template("cc-by-nc", "licensed under cc by nc", ("under cc by nc",)),
    Template("cc-by-sa", "licensed under cc by sa", ("under cc by sa",)),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", ("general public license version 2",)),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", ("general public license version 3",)),
    Template("lgpl", "lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", ("permission is hereby granted", "free of charge")),
    Template("mpl", "mozilla public license"),
    Template("reserved", "all rights reserved"),
    Template("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("permission to use copy modify", "is hereby granted")),
    Template("artistic", "artistic license"),
    Template("boost", "boost software license"),
    Template("cc0", "cc0 1 0 universal", ("cc0 1 0",)),
    Template("epl", "eclipse public license"),
    Template("gfdl", "gnu free documentation license", ("free documentation license",)),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", ("free software you can redistribute it", "general public license")),
    Template("isc", "isc license"),
    Template("no-warranty", "the software is provided as is without warranty of any kind express or implied", ("provided as is without warranty of any kind",)),
    Template("ofl", "sil open font license", ("open font license",)),
    Template("public-domain", "this is free and unencumbered software released into the public domain", ("unencumbered software", "public domain")),
    Template("zlib", "this software is provided as is without any express or implied warranty", ("as is without any express or implied warranty",)),
)
"""Wordings of licence grants and reservations."""

TAGGED = (
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0",
    "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC",
    "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib",
)
"""Names that SPDX tags in source files give to common licences."""

TAGS = tuple(
    Template(name.lower(), " ".join(["spdx license identifier", *re.split(r"[-.]", name.lower())])) for name in TAGGED
)


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def templates_in(table: DataFrame) -> list[Template]:
    """Templates from rows of ``label``, ``wording`` and an array of ``keys``, as whole texts with any punctuation.

    The list is kept on the driver and in every plan, so it is for wordings, not for a corpus.
    """

    def plain(text: Column) -> Column:
        return F.array_join(words(text), " ")

    keys = F.transform(F.coalesce("keys", F.array().cast("array<string>")), plain)
    return [Template(r.label, r.wording, tuple(r["keys"])) for r in table.select("label", plain(F.col("wording")).alias("wording"), keys.alias("keys")).collect()]


def document_frequencies(docs: DataFrame, text: str, vocabulary: Sequence[str]) -> dict[str, int]:
    """In how many texts each word of the vocabulary occurs; one number per word reaches the driver."""
    held = docs.select(F.explode(F.array_intersect(words(F.col(text)), F.array(*map(F.lit, vocabulary)))).alias("word"))
    return dict(held.groupBy("word").count().collect())


def rarest_words(template: Template, frequency: dict[str, int]) -> list[tuple[str, int]]:
    """The template's two key words with the highest inverse document frequency, and their places; one word counts twice."""
    ranked = sorted(template.key_words().items(), key=lambda item: (frequency.get(item[0], 0), item))
    return [ranked[0], ranked[min(1, len(ranked) - 1)]]


_PLACES = 1 << 33
"""A candidate is one number: the template's number times this, plus the first word's place moved up by half of it."""


def _index(entries: Sequence[tuple[str, int]]) -> Column:
    """A map from each word to what its templates add to the word's place in a text to give a candidate."""
    held: dict[str, list[int]] = {}
    for number, (word, place) in enumerate(entries):
        held.setdefault(word, []).append(number * _PLACES + _PLACES // 2 - place)
    return F.create_map(*[part for word, offsets in held.items() for part in (F.lit(word), F.array(*[F.lit(o).cast("bigint") for o in offsets]))])


def _fetched(postings: Column, index: Column) -> Column:
    found = F.transform(postings, lambda p: F.transform(F.try_element_at(index, p["word"]), lambda offset: offset + p["at"]))
    return F.flatten(F.array_compact(found))


def _described(templates: Sequence[Template]) -> Column:
    """The templates as one constant array, from which a candidate takes its own by number."""

    def split(text: str) -> Column:
        return F.split(F.lit(text), " ")

    def keys(template: Template) -> Column:
        return F.array(*[F.struct(F.lit(first).alias("first"), split(" ".join(own)).alias("words")) for first, own in template.key_places()])

    return F.array(*[F.struct(F.lit(t.label).alias("label"), split(t.wording).alias("wording"), keys(t).alias("keys")) for t in templates])


def _verified(candidates: Column, described: Column, own: Column) -> Column:
    """Candidates whose key phrases stand in their places: template number, label, first word, share of the wording found."""

    def opened(candidate: Column) -> Column:
        number = F.floor(candidate / _PLACES).cast("int")
        begin = (candidate - number.cast("bigint") * _PLACES - _PLACES // 2).cast("int")
        return F.struct(number.alias("number"), begin.alias("begin"), F.get(described, number).alias("template"))

    def complete(found: Column) -> Column:
        def stands(key: Column) -> Column:
            at = found["begin"] + key["first"]
            return F.when(at >= 0, F.slice(own, at + 1, F.size(key["words"])) == key["words"]).otherwise(False)

        return F.forall(found["template"]["keys"], stands)

    def reported(found: Column) -> Column:
        wording = found["template"]["wording"]
        there = F.filter(wording, lambda word, i: F.get(own, found["begin"] + i).eqNullSafe(word))
        return F.struct(
            found["number"].alias("number"),
            found["template"]["label"].alias("label"),
            found["begin"].cast("bigint").alias("first_word"),
            (F.size(there) / F.size(wording)).alias("share"),
        )

    return F.transform(F.filter(F.transform(candidates, opened), complete), reported)


def _numbered_within(found: Column, start: int, end: int) -> Column:
    mine = F.filter(found, lambda f: (f["number"] >= start) & (f["number"] < end))
    return F.transform(mine, lambda f: f.dropFields("number"))


def find_notices(
    docs: DataFrame, groups: dict[str, Sequence[Template]], text: str = "text"
) -> DataFrame:
    """All columns with ``n_words`` and, per group of templates, an array of places found under the group's name.

    Places are in the order of the templates, then of the text.
    """
    templates = [template for group in groups.values() for template in group]
    vocabulary = sorted({word for template in templates for word in template.key_words()})
    frequency = document_frequencies(docs, text, vocabulary)
    first, second = zip(*[rarest_words(template, frequency) for template in templates])
    looked_up = sorted({word for word, _ in (*first, *second)})
    # Exploding an array of one element computes the words once; a plain column would be
    # computed again for each element by the functions below.
    split = docs.select("*", F.explode(F.array(words(F.col(text)))).alias("_words"))
    own = F.col("_words")
    listed = F.transform(own, lambda word, at: F.when(word.isin(looked_up), F.struct(word.alias("word"), at.alias("at"))))
    postings = F.when(F.arrays_overlap(own, F.array(*map(F.lit, looked_up))), F.array_compact(listed))
    posted = split.select("*", F.explode(F.array(postings)).alias("_postings"))
    candidates = F.array_sort(F.array_intersect(*[_fetched(F.col("_postings"), _index(entries)) for entries in (first, second)]))
    noted = posted.select("*", F.explode(F.array(_verified(candidates, _described(templates), own))).alias("_found"))
    found, start = {}, 0
    for name, group in groups.items():
        found[name] = F.coalesce(_numbered_within(F.col("_found"), start, start + len(group)), F.array())
        start += len(group)
    return noted.withColumns({"n_words": F.size(own).cast("bigint"), **found}).drop("_words", "_postings", "_found")


def labels(found: Column) -> Column:
    """Distinct labels in order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
