"""Licence notices in texts: passages compared with licence templates by their word bigrams.

A text's passages are the whole text, its paragraphs and its sentences or lines. A
passage is a notice when the Dice coefficient of its and a template's sets of
word bigrams reaches a threshold. To reach it, most bigrams of either set must be in
the other: a text without any of the templates' rarer bigrams is not even cut into
passages, and a passage that is mostly other words meets no template. Everything is
a built-in SQL function.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glowmart.llm.contamination import padded_words
from glowmart.llm.tables import stored
from glowmart.operators.joins import sized_broadcast

# Names under which notices cite a licence.
CITED = {
    "MIT": ("MIT License", "MIT Licence"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",),
}
OPENINGS = ("Released under", "Licensed under", "Distributed under", "Available under", "This work is licensed under")

# Creative Commons: conditions and versions, in short and in full.
CONDITIONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
CC_KINDS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("3.0", "4.0")

# Full licence texts, one file each, with the headers that they ask source files to carry.
TEXTS = Path(__file__).parent / "licence_texts"
# Their paragraphs and sentences are templates, but for shorter ones: a single line of another licence can be as like those.
LEAST_WORDS = 18

# Notices of licences without a full text here, and passages often quoted alone.
PASSAGES = (
    ("all-rights-reserved", "All rights reserved."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
            "is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
                   "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("LGPL-2.1", "\"Source code\" for a work means the preferred form of the work for making modifications to it."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
)

# What parts paragraphs: lines without letters or digits, so that comment marks may stand in them.
BLANK = r"\n[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\n"
SENTENCE_END = r"(?<=[.!?])\s+"

# Pairs that are looked up in a text before it is taken apart, at most; with more, every text is taken apart.
MOST_LISTED = 100_000


def known_templates() -> Iterator[tuple[str, str]]:
    """Licence and text of every built-in template."""
    yield from PASSAGES
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        parts = dict.fromkeys(part for cut in (BLANK, rf"{BLANK}|{SENTENCE_END}") for part in re.split(cut, text))
        yield from ((path.stem, part) for part in parts if len(re.findall(r"\w+", part)) >= LEAST_WORDS)
    for opening in OPENINGS:
        for licence, names in CITED.items():
            yield from ((licence, f"{opening} the {name}") for name in names)
        for kind in CC_KINDS:
            full = "-".join(CONDITIONS[part] for part in kind.split("-"))
            for version in CC_VERSIONS:
                yield f"CC-{kind}-{version}", f"{opening} CC {kind} {version}"
                yield f"CC-{kind}-{version}", f"{opening} a Creative Commons {full} {version} International License"


def templates(spark: SparkSession) -> DataFrame:
    """The built-in templates as a table (licence, text)."""
    return spark.createDataFrame(list(known_templates()), "licence string, text string")


def passages(text: Column) -> Column:
    """The whole text, then its paragraphs, then its sentences, then those cut at line breaks too, each distinct passage once.

    Sentences run across line breaks, but not across paragraphs.
    """
    whole = F.coalesce(text, F.lit(""))
    cuts = (BLANK, rf"{BLANK}|{SENTENCE_END}", rf"\n|{SENTENCE_END}")
    return F.array_distinct(F.concat(F.array(whole), *(F.split(whole, cut) for cut in cuts)))


def with_bigrams(rows: DataFrame) -> DataFrame:
    """``rows`` with ``pairs``: hashes of the distinct pairs of neighbouring words in ``text``.

    Words are lower-cased and lose their punctuation.
    """
    # The padded words start and end with an empty one, which is no part of a pair.
    inner = F.greatest(F.lit(0), F.size("__words") - 3)
    pairs = F.zip_with(F.slice("__words", 2, inner), F.slice("__words", 3, inner), lambda a, b: F.xxhash64(a, b))
    return rows.withColumn("__words", padded_words(F.col("text"))).withColumn("pairs", F.array_distinct(pairs)).drop("__words")


def _any_of(pairs: str, listed: DataFrame) -> tuple[Column, Column]:
    """Whether the array ``pairs`` has one of the ``listed`` pairs, and how many; both as if all were, when too many are listed."""
    values = [r.pair for r in listed.select("pair").distinct().limit(MOST_LISTED + 1).collect()]
    if len(values) > MOST_LISTED:
        return F.lit(True), F.size(pairs)
    test = f"p -> p IN ({', '.join(f'{v}L' for v in values) or 'NULL'})"
    return F.expr(f"exists({pairs}, {test})"), F.expr(f"size(filter({pairs}, {test}))")


def find_notices(docs: DataFrame, known: DataFrame | None = None, least: float = 0.8) -> DataFrame:
    """Per document: doc_id and notices, an array of (score, licence, passage), best first.

    ``docs`` has doc_id and text; ``known`` licence and text, the built-in templates
    by default. ``passage`` is an index into ``passages(text)``. Each passage counts
    for the licence it is most like, by a Dice coefficient of ``least`` or more.
    Licences share passages: of equals, the one counts that most other passages
    of the document name alone, then the one with the shortest name (variants add to
    the name of what they vary), then the first by name. Templates of fewer than two words match nothing.
    NULL and empty texts have no notices; repeated rows are returned each; other columns are ignored.
    """
    known = templates(docs.sparkSession) if known is None else known
    # Of either set, this share of pairs at least is in the other when the coefficient is reached.
    share = least / (2 - least) - 1e-9

    def fit(size: Column, wanted: Column) -> Column:
        """Whether sets of these sizes can reach the coefficient: the smaller one may lie wholly in the other."""
        return 2 * F.least(size, wanted) / (size + wanted) >= least

    wanted = with_bigrams(known.where("licence IS NOT NULL").select("licence", "text").distinct()).where(F.size("pairs") > 0)
    wanted = stored(wanted.select("licence", F.xxhash64("text").alias("template"), F.size("pairs").alias("wanted"), F.explode("pairs").alias("pair")), "licence-pairs")
    # A template that lacks so many of its pairs in a text is not there: one of its rarest must be.
    uses = wanted.groupBy("pair").agg(F.count(F.lit(1)).alias("uses"))
    place = F.row_number().over(Window.partitionBy("licence", "template").orderBy("uses", "pair"))
    rare = wanted.join(uses, "pair").withColumn("place", place).where(F.col("place") <= F.col("wanted") - F.ceil(F.col("wanted") * share) + 1)
    has_rare, _ = _any_of("pairs", rare)
    _, n_known = _any_of("pairs", wanted)

    # Numbered before they are taken apart: an id made beside the explode would differ between passages.
    rows = with_bigrams(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))
    cut = F.when(has_rare, passages(F.col("text"))).otherwise(F.array(F.lit("")))
    rows = rows.select("row", "doc_id", F.posexplode(cut).alias("passage", "text"))
    sized = with_bigrams(rows).withColumn("size", F.size("pairs"))
    # Every document's whole text has one more entry, NULL, so that documents without notices stay.
    pairs = F.when(n_known >= F.col("size") * share, F.col("pairs")).otherwise(F.array().cast("array<bigint>"))
    pairs = F.when(F.col("passage") == 0, F.array_append(pairs, F.lit(None).cast("bigint"))).otherwise(pairs)
    entries = sized.select("row", "doc_id", "passage", "size", F.explode(pairs).alias("pair"))
    head = docs.sparkSession.createDataFrame([(None, 0, 1, None)], "licence string, template long, wanted int, pair long")
    fits = F.col("e.pair").isNull() | fit(F.col("size"), F.col("wanted"))
    met = entries.alias("e").join(sized_broadcast(wanted.unionByName(head)).alias("w"), F.col("e.pair").eqNullSafe(F.col("w.pair")) & fits)
    score = 2 * F.count(F.lit(1)) / (F.col("size") + F.col("wanted"))
    scored = met.groupBy("row", "doc_id", "passage", "size", "licence", "template", "wanted").agg(score.alias("score"))
    scored = scored.where(F.col("licence").isNull() | (F.col("score") >= least))
    near = F.when(F.col("licence").isNotNull(), F.struct((-F.col("score")).alias("score"), F.length("licence").alias("length"), "licence"))
    best = scored.groupBy("row", "doc_id", "passage").agg(F.array_sort(F.collect_set(near)).alias("near"))
    closest = F.transform(F.filter("near", lambda n: n["score"] == F.col("near")[0]["score"]), lambda n: n["licence"])
    notice = F.when(F.size("near") > 0, F.struct(F.col("near")[0]["score"].alias("score"), closest.alias("closest"), "passage"))
    found = best.groupBy("row", "doc_id").agg(F.collect_list(notice).alias("found"))
    alone = F.flatten(F.transform(F.filter("found", lambda n: F.size(n["closest"]) == 1), lambda n: n["closest"]))
    found = found.withColumn("alone", alone)

    def named(n: Column) -> Column:
        uses = F.transform(n["closest"], lambda x: F.struct((-F.size(F.filter("alone", lambda y: y == x))).alias("uses"), F.length(x).alias("length"), x.alias("licence")))
        return F.struct(n["score"].alias("score"), F.array_min(uses)["licence"].alias("licence"), n["passage"].alias("passage"))

    notices = F.sort_array(F.transform("found", named))
    return found.select("doc_id", F.transform(notices, lambda n: n.withField("score", -n["score"])).alias("notices"))
