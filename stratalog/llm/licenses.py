"""Find licence notices in texts by comparing passages with templates.

Lines, paragraphs and word windows of template length are normalised to
lower-case words and compared with templates by the Dice coefficient of their
word bigrams. Relatives such as the versions of a licence differ in a few words
only, so a passage must also hold the same telling words as the template.
A coefficient of t needs sizes within a factor of (2 - t) / t and t / (2 - t) of
the template's bigrams, which rules out most passages before any is compared.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalog.sources.tables import read_table

LEAST_DICE = 0.8

# Words that set relatives apart: versions, and variants of a licence.
TELLING = "1 2 3 4 5 lesser affero sharealike sa noncommercial nc noderivatives noderivs nd".split()
# Rewritten in this order, so that spellings of one thing compare as equal.
SPELLINGS = [("[^a-z0-9]+", " "), (r"\bv([0-9])", "v $1"), (r"\b(non|share|no) (commercial|alike|deriv)", "$1$2"), ("gnu library general", "gnu lesser general")]
# Every template has one of these words.
NAMING = "licen[cs]e|permission|redistribution"

_GNU = [
    ("GPL-1.0", "", "1"), ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("AGPL-3.0", "Affero ", "3"),
    ("LGPL-2.0", "Lesser ", "2"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"),
]
_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
]
# Openings and notices of common licences, by SPDX name.
TEMPLATES = [
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    *((name, f"This work is licensed under the GNU {kind}General Public License, version {version}.") for name, kind, version in _GNU),
    *((name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.") for name, kind, version in _GNU),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"CC-{name}-{version}", f"This work is licensed under a Creative Commons {kind} {version} {reach} License.") for name, kind in _COMMONS for version, reach in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))),
    *((f"CC-{name}-{version}", f"Licensed under CC {name} {version}.") for name in dict(_COMMONS) for version in ("4.0", "3.0", "2.5", "2.0")),
]


def normal_words(text: str) -> list[str]:
    """The words of a text as they are compared."""
    text = text.lower()
    for pattern, to in SPELLINGS:
        text = re.sub(pattern, re.sub(r"\$(\d)", r"\\\1", to), text)
    return text.split()


def word_bigrams(text: str) -> list[str]:
    """Distinct pairs of neighbouring words of a normalised text."""
    words = normal_words(text)
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def _normal(text: Column) -> Column:
    text = F.lower(text)
    for pattern, to in SPELLINGS:
        text = F.regexp_replace(text, pattern, to)
    return F.trim(text)


def _bigrams(words: Column) -> Column:
    pairs = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def window_patterns(templates: list[tuple[str, str]]) -> list[str]:
    """Patterns of the word windows that can be close to a template, one for each length.

    A close window lacks at most a third of a template's bigrams, so that one of
    the first third and one more is in it. It need not begin before that.
    """
    starts: dict[int, dict[str, None]] = {}
    for _, text in templates:
        grams = word_bigrams(text)
        missing = int(len(grams) * (1 - LEAST_DICE / (2 - LEAST_DICE)))
        starts.setdefault(len(normal_words(text)), {}).update(dict.fromkeys(grams[: missing + 1]))
    return [rf"\b(?=((?:{'|'.join(pairs)})\b(?: [a-z0-9]+){{0,{size - 2}}}))" for size, pairs in starts.items() if pairs]


def find_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licence notices in every text, with the closest template's licence.

    Returns ``doc_id``, ``license``, ``dice`` (0.8 or more) and ``passage``
    (normalised), one row per document row and distinct line or paragraph that
    is a notice. A licence that only stands within longer lines has one row,
    with its closest words. Of equally close templates the first by name counts.
    Null and empty texts have none; other columns are ignored.
    """
    known = [
        {"license": name, "pairs": grams, "telling": sorted({*TELLING} & {*normal_words(text)})} for name, text in templates if (grams := word_bigrams(text))
    ]
    reach = (2 - LEAST_DICE) / LEAST_DICE
    least = min(len(t["pairs"]) for t in known) / reach
    table = F.from_json(F.lit(json.dumps(known)), "array<struct<license: string, pairs: array<string>, telling: array<string>>>")
    telling = F.array(*map(F.lit, TELLING))

    def judged(passages: Column) -> Column:
        """Notices among normalised passages, each with its closest template."""

        def closest(p: Column) -> Column:
            def closeness(template: Column) -> Column:
                both = F.size(F.array_intersect(p["pairs"], template["pairs"]))
                return F.struct((-2 * both / (F.size(p["pairs"]) + F.size(template["pairs"]))).alias("distance"), template["license"].alias("license"), p["passage"].alias("passage"))

            fitting = F.filter(table, lambda t: (t["telling"] == p["telling"]) & F.size(p["pairs"]).between(F.size(t["pairs"]) / reach, F.size(t["pairs"]) * reach))
            return F.slice(F.array_sort(F.filter(F.transform(fitting, closeness), lambda c: c["distance"] <= -LEAST_DICE)), 1, 1)

        split = F.transform(passages, lambda p: F.struct(p.alias("passage"), F.split(p, " ").alias("words")))
        long = F.filter(split, lambda p: F.size(p["words"]) > least)
        described = F.transform(
            long, lambda p: F.struct(p["passage"].alias("passage"), _bigrams(p["words"]).alias("pairs"), F.array_sort(F.array_intersect(telling, p["words"])).alias("telling"))
        )
        return F.flatten(F.transform(described, closest))

    # Only texts and passages with a word that all notices use are looked at.
    naming = NAMING if templates is TEMPLATES else ""
    passages = F.filter(F.array_union(F.split("text", "\n"), F.split("text", r"\n[ \t\r]*\n")), lambda p: F.lower(p).rlike(naming))
    windows = F.array_distinct(F.concat(*(F.regexp_extract_all("flat", F.lit(p), F.lit(1)) for p in window_patterns(templates))))
    windows = F.filter(windows, lambda p: p.rlike(naming))
    # Each step is a column of its own in an exploded row, so that it is evaluated once.
    once = lambda rows, keep, **new: rows.select(*keep, F.explode(F.array(F.struct(*(c.alias(n) for n, c in new.items())))).alias("x")).select(*keep, "x.*")
    texts = once(documents.where(F.lower("text").rlike(naming)), ["doc_id"], flat=_normal(F.col("text")), lines=F.array_distinct(F.transform(passages, _normal)))
    found = once(texts, ["doc_id", "flat"], whole=judged(F.col("lines")), within=judged(windows))
    # Sorted by closeness, the first window of a licence is its best.
    within = F.aggregate(
        F.array_sort("within"), F.col("whole"), lambda kept, c: F.when(F.exists(kept, lambda k: k["license"] == c["license"]), kept).otherwise(F.concat(kept, F.array(c)))
    )
    # Both BSD licences open alike; the shorter one has no clause on names.
    short = F.col("flat").contains("redistributions in binary form must reproduce") & ~F.col("flat").contains("neither the name")
    return found.select("doc_id", short.alias("short"), F.explode(within).alias("f")).select(
        "doc_id", F.when(F.col("short") & (F.col("f.license") == "BSD-3-Clause"), "BSD-2-Clause").otherwise(F.col("f.license")).alias("license"),
        (-F.col("f.distance")).alias("dice"), "f.passage",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents of a folder of tables."""
    return find_licenses(read_table(spark, folder, "documents"))
