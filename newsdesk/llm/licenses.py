"""Find the licence of every file: its own notice, or that of the nearest licence file above it.

Lines that speak of a licence, and licence files as a whole, are compared with the wording
of known licences by the cosine of their TF-IDF vectors: words that all templates share count
little, words that tell licences apart count much, and words that no template has count most.
A version or a variant that a template does not name, or names and the notice does not, rules
the template out, however alike the rest is.

A file without a notice of its own inherits from the nearest folder above it that holds a
licence file, by a join of the folders' paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache, lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.session import materialize

RESERVED = "All-Rights-Reserved"
_CREATIVE_COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
_GNU = {"": "General", "L": "Lesser General", "A": "Affero General"}


def _templates() -> dict[str, list[str]]:
    """The usual wording of short notices and of the opening of full texts, by licence."""
    found = {
        RESERVED: ["All rights reserved.", "Copyright (c). All rights reserved."],
        "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"],
        "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "BSD 2-Clause Simplified License"],
        "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "BSD 3-Clause New or Revised License"],
        "CC0-1.0": ["Released under CC0 1.0.", "Creative Commons CC0 1.0 Universal Public Domain Dedication"],
        "EPL-2.0": ["Licensed under the Eclipse Public License, version 2.0.", "Eclipse Public License - v 2.0"],
        "ISC": ["Released under the ISC License.", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee"],
        "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
        "MPL-2.0": ["This work is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
    }
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        named = "-".join(_CREATIVE_COMMONS[t] for t in terms.split("-"))
        for version in ("3.0", "4.0"):
            found[f"CC-{terms}-{version}"] = [f"Licensed under CC {terms} {version}.", f"Creative Commons {named} {version} International"]
    gnu = (("", "2.0", "June 1991"), ("", "3.0", "29 June 2007"), ("L", "2.1", "February 1999"), ("L", "3.0", "29 June 2007"), ("A", "3.0", "19 November 2007"))
    for letter, version, date in gnu:
        written = version.removesuffix(".0")
        found[f"{letter}GPL-{version}"] = [
            f"This work is licensed under the GNU {_GNU[letter]} Public License, version {written}.",
            f"Licensed under the {letter}GPL v{written}.", f"GNU {_GNU[letter]} Public License Version {written}, {date}",
        ]
    return found


TEMPLATES = _templates()
# Words that make another licence of otherwise equal notices.
VARIANTS = {"lesser", "library", "affero", "lgpl", "agpl", "nc", "sa", "nd", "noncommercial", "sharealike", "noderivatives"}
# Words of templates that also stand in lines without a word on licences; "mit" is also German for "with", so only MIT in capitals counts.
SPEAKS_OF_LICENCE = r"\b(?:MIT|ISC|BSD|[LA]?GPL|MPL|EPL|CC0|CC BY)\b|(?i)licen[cs]e|copyright|rights reserved|creative commons|hereby granted|permission to use"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([-._].*)?$"
_WORD = re.compile(r"[a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)*")
_VERSION = re.compile(r"[0-9](?:\.[0-9]+)*")
MIN_COSINE = 0.6


class Template(NamedTuple):
    license: str
    weights: dict[str, float]  # of unit length
    marks: frozenset[str]


def _words(text: str) -> Counter:
    """The words of a notice; a version 3.0 counts as 3, and v3 as v and 3."""
    text = re.sub(r"(?<=\bnon)-(?=commercial)|(?<=\bshare)-(?=alike)|(?<=\bno)-(?=derivatives)", "", text.lower())
    return Counter(w.removesuffix(".0") for w in _WORD.findall(re.sub(r"\bv(?=[0-9])", "v ", text)))


def _marks(words: Counter) -> frozenset[str]:
    """What has to agree: versions, which are numbers of one digit before any dot, and variants."""
    return frozenset(w for w in words if w in VARIANTS or _VERSION.fullmatch(w))


@cache
def templates() -> tuple[list[Template], dict[str, float]]:
    """All templates, and how rare each word is among them."""
    texts = [(name, _words(t)) for name, own in TEMPLATES.items() for t in own]
    held = Counter(w for _, words in texts for w in words)
    rarity = {w: math.log((len(texts) + 1) / n) for w, n in held.items()}
    found = []
    for name, words in texts:
        weights = {w: n * rarity[w] for w, n in words.items()}
        length = math.hypot(*weights.values())
        found.append(Template(name, {w: x / length for w, x in weights.items()}, _marks(words)))
    return found, rarity


@lru_cache(maxsize=10_000)
def score_notice(notice: str) -> tuple[str, float] | None:
    """The licence whose template is most like a notice and the cosine, or None below MIN_COSINE."""
    known, rarity = templates()
    words = _words(notice)
    unknown = math.log(sum(map(len, TEMPLATES.values())) + 1)
    weights = {w: n * rarity.get(w, unknown) for w, n in words.items()}
    length, marks = math.hypot(*weights.values()), _marks(words)
    scored = [(sum(x * weights.get(w, 0.0) for w, x in t.weights.items()) / length, t.license) for t in known if t.marks == marks] if words else []
    cosine, name = max(scored, key=lambda s: (round(s[0], 9), s[1]), default=(0.0, ""))
    return (name, cosine) if cosine >= MIN_COSINE else None


def best_license(notices: str | Column) -> Column:
    """The licence of the most similar of a file's notices; null if none is like a template."""

    def run(column: pa.Array) -> pa.Array:
        scored = ([s for s in map(score_notice, lines or []) if s] for lines in column.to_pylist())
        return pa.array([min(own, key=lambda s: (s[0] == RESERVED, -s[1], s[0]))[0] if own else None for own in scored], pa.string())

    return F.arrow_udf(run, T.StringType())(notices)


def file_licenses(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """For each path: license, how it was found (notice, folder or null) and from which folder.

    Of several licences in one file the most similar notice wins, then the first name in
    order; reserved rights count only in a file that grants no licence. Null paths are left
    out; rows that repeat a path count as one file, with the first of their licences in
    order. A null or empty text has no notice, but may inherit one.
    """
    named = files.filter(F.col(path).isNotNull()).select(F.col(path).alias("path"), F.col(text).alias("text"))
    is_licence = F.rlike(F.substring_index("path", "/", -1), F.lit(LICENCE_FILE))
    lines = F.split("text", r"\n")
    # A licence's name and version may stand on two lines, so the opening of a licence file counts as one notice too.
    opening = F.array_join(F.slice(F.filter(lines, lambda line: F.trim(line) != ""), 1, 2), " ")
    notices = F.filter(F.when(is_licence, F.array_append(lines, opening)).otherwise(lines), lambda line: F.rlike(line, F.lit(SPEAKS_OF_LICENCE)))
    read = materialize(named.select("path", best_license(notices).alias("license")), "own_licenses")
    granted = F.when(F.col("license") != RESERVED, F.col("license"))
    own = read.groupBy("path").agg(F.coalesce(F.min(granted), F.min("license")).alias("license"))

    folder = F.when(F.contains("path", F.lit("/")), F.regexp_replace("path", r"/[^/]*$", "")).otherwise("")
    holders = own.filter(is_licence & F.col("license").isNotNull()).select(folder.alias("above"), "license").groupBy("above").agg(F.min("license").alias("inherited"))
    all_files = own.withColumn("folder", folder)
    # Every folder above a folder, itself and the top included.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    climbed = all_files.select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = climbed.join(holders, "above").groupBy("folder").agg(F.max(F.struct(F.length("above"), "above", "inherited")).alias("near"))
    joined = all_files.join(nearest, "folder", "left")
    by = F.when(F.col("license").isNotNull(), "notice").when(F.col("near").isNotNull(), "folder")
    return joined.select(
        "path", F.coalesce("license", "near.inherited").alias("license"), by.alias("found_by"),
        F.when(by == "folder", F.col("near.above")).alias("found_in"),
    )
