"""Licences of files, from their own notices or from a directory above.

Whole licence files, header blocks, and paragraphs and lines that speak of a licence
are compared with full licence texts, usual headers and short notices by the cosine of
their TF-IDF vectors, kept as rows of terms. An SPDX tag names its licence outright. Otherwise the largest part of a file that is like a
template decides, as a single line often lacks the version. A file without a notice of
its own gets the licence of the nearest directory above it that has a licence file."""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual notices by SPDX identifier.
TEMPLATES = {
    "MIT": "Released under the MIT License",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-2.0": "This program is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This program is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This program is licensed under the GNU Affero General Public License, version 3",
    "BSD-3-Clause": "Redistribution and use in source and binary forms are permitted under the BSD License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0, Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0, Creative Commons Attribution ShareAlike 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial 4.0 International License",
    "CC0-1.0": "Released into the public domain under CC0 1.0 Universal",
}
_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as "
    "published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
#: Titles and the headers that the licences ask for.
HEADERS = (
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"), ("GPL-2.0", _GNU.format("program", "", "2")),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"), ("GPL-3.0", _GNU.format("program", "", "3")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"), ("LGPL-2.1", _GNU.format("library", "Lesser ", "2.1")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"), ("LGPL-3.0", _GNU.format("library", "Lesser ", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"), ("AGPL-3.0", _GNU.format("program", "Affero ", "3")),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
     "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
)
#: Full texts, each in a file named by its identifier.
TEXTS = Path(__file__).parent / "license_texts"
NOTICE = r"(?i)licen[cs]e|public domain|\bSPDX\b|redistribution|permission is hereby granted|permission to use, copy"
SPDX_TAG = r"(?i)SPDX-License-Identifier:\s*\(*([a-z0-9.+-]+)"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
#: Every full licence text disclaims warranties, or adds permissions to one that does; what has fewer characters is a notice.
LICENSE_TEXT, LEAST_TEXT = r"(?i)warrant|additional\s+permissions", 500
#: Least cosine of a line, of a larger part (prose shares its common words with full texts), and of a text that is nothing but a licence.
MIN_COSINE, MIN_LARGE, MIN_WHOLE = 0.4, 0.6, 0.9


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0))


def all_templates() -> list[tuple[str, str]]:
    """Pairs of identifier and text: notices, headers and full texts."""
    return [*TEMPLATES.items(), *HEADERS, *((path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt")))]


def _templates(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """Rows (term, template, license, rarity, share): unit vectors over the templates' terms."""
    rows = [(number, *pair) for number, pair in enumerate(templates)]
    words = spark.createDataFrame(rows, "template int, license string, text string").select(
        "template", "license", F.explode(terms(F.col("text"))).alias("term")
    ).groupBy("template", "license", "term").agg(F.count("*").alias("times"))
    rarity = words.groupBy("term").agg(F.log((F.lit(len(templates)) + 1) / F.count("*")).alias("rarity"))
    weighed = words.join(rarity, "term").withColumn("weight", F.col("times") * F.col("rarity"))
    length = weighed.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return weighed.join(length, "template").select("term", "template", "license", "rarity", (F.col("weight") / F.col("length")).alias("share"))


def notices(files: DataFrame, templates: dict[str, str] | None = None, unnamed: Column | None = None) -> DataFrame:
    """Rows (notice, license, cosine) for each distinct part of a file that matches a template.

    ``notice`` is the part's digest. Only distinct parts are compared, so a notice in
    very many files is one row."""
    templates = list(templates.items()) if templates else all_templates()
    unnamed = F.lit(False) if unnamed is None else unnamed
    vectors = _templates(files.sparkSession, templates)
    lines = files.select(F.explode(_parts(F.col("path"), F.col("text"), unnamed)).alias("part")).select("part.text").distinct().select(
        _digest(F.col("text")).alias("notice"), "text")
    counted = lines.select("notice", F.explode(terms(F.col("text"))).alias("term")).groupBy("notice", "term").agg(
        F.count("*").alias("times")
    )
    # At most a few thousand rows, as many as the templates have words.
    known = F.broadcast(vectors.select("term", "rarity").distinct())
    weighed = counted.join(known, "term", "left").withColumn(
        "weight", F.col("times") * F.coalesce("rarity", F.lit(math.log(len(templates) + 1) / 2))
    )
    length = weighed.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = weighed.join(F.broadcast(vectors.select("term", "template", "license", "share")), "term").groupBy("notice", "template", "license").agg(
        F.sum(F.col("weight") * F.col("share")).alias("product")
    )
    best = products.join(length, "notice").withColumn("cosine", F.round(F.col("product") / F.col("length"), 6)).groupBy(
        "notice"
    ).agg(F.max(F.struct("cosine", "license")).alias("best"))
    return best.filter(F.col("best.cosine") >= MIN_COSINE).select("notice", "best.license", "best.cosine")


def declared(text: Column, licenses: list[str]) -> Column:
    """The licence of the first SPDX tag that names one of ``licenses``, whether this or later versions apply."""
    known = F.create_map(*(F.lit(word) for name in licenses for word in (name.lower(), name)))
    tags = F.regexp_extract_all(text, F.lit(SPDX_TAG), F.lit(1))
    names = F.transform(tags, lambda tag: F.try_element_at(known, F.regexp_replace(F.lower(tag), r"(-only|-or-later|\+)$", "")))
    return F.try_element_at(F.array_compact(names), F.lit(1))


def _digest(part: Column) -> Column:
    return F.sha2(part, 256)


def _parts(path: Column, text: Column, unnamed: Column) -> Column:
    """What is compared of a file, as structs (rank, text); larger parts have higher ranks."""
    ranked = lambda rank, parts: F.transform(F.array_distinct(parts), lambda part: F.struct(F.lit(rank).alias("rank"), part.alias("text")))
    speaking = lambda parts: F.filter(parts, lambda part: part.rlike(NOTICE))
    lines = F.split(text, "\n")
    # The lines before the first that is neither a comment nor blank.
    code = F.array_position(F.transform(lines, lambda line: line.rlike(r"^\s*(?:$|#|//|/?\*|--|;|%|<!--)")), False)
    header = F.when(text.rlike(r"^\s*/\*"), F.substring_index(text, "*/", 1)).otherwise(
        F.array_join(F.slice(lines, F.lit(1), F.when(code > 0, code - 1).otherwise(F.size(lines)).cast("int")), "\n"))
    whole = F.when(path.rlike(LICENSE_FILE) | (unnamed & (F.length(text) >= LEAST_TEXT) & text.rlike(LICENSE_TEXT)), F.array(text)).otherwise(F.array().cast("array<string>"))
    paragraphs = F.split(text, r"\n[^\p{L}\p{N}\n]*+\n")
    parts = F.concat(ranked(3, whole), ranked(2, speaking(F.array(header))), ranked(1, speaking(paragraphs)), ranked(0, speaking(lines)))
    return F.when(text.rlike(NOTICE), parts)


def find_licenses(files: DataFrame, templates: dict[str, str] | None = None, unnamed: Column | None = None) -> DataFrame:
    """Rows (doc_id, path, license, cosine, origin), one for each file.

    ``files`` has doc_id, path and text. ``origin`` is the file itself (own), the
    directory that the licence comes from, or null where there is none. Of
    several notices of a size the closest to a template counts, and of several licence files in a
    directory likewise; names break ties. A tag in the text goes before all notices. Null paths inherit nothing. Files are told apart
    by doc_id and path; repeated rows stay.

    A licence file is known by its name. Where ``unnamed`` holds, the path has no real
    file name, and a text that is nothing but a licence is the licence file of its directory."""
    unnamed = F.lit(False) if unnamed is None else F.coalesce(unnamed, F.lit(False))
    matched = notices(files, templates, unnamed)
    names = sorted(templates or {name for name, _ in all_templates()})
    tagged = files.select("doc_id", "path", declared(F.col("text"), names).alias("license")).filter("license is not null").select(
        "doc_id", "path", F.lit(4).alias("rank"), "license", F.lit(1.0).alias("cosine"), F.lit(False).alias("unnamed"))
    own = (
        files.select("doc_id", "path", unnamed.alias("unnamed"), F.explode(_parts(F.col("path"), F.col("text"), unnamed)).alias("part"))
        .select("doc_id", "path", "unnamed", "part.rank", _digest(F.col("part.text")).alias("notice")).join(matched, "notice")
        .drop("notice").unionByName(tagged)
        .filter((F.col("rank") == 0) | (F.col("cosine") >= MIN_LARGE)).groupBy("doc_id", "path").agg(
            F.max(F.struct("rank", "cosine", "license")).alias("best"),
            F.bool_or(F.col("unnamed") & (F.col("rank") == 3) & (F.col("cosine") >= MIN_WHOLE)).alias("whole"))
        .select("doc_id", "path", F.struct("best.cosine", "best.license").alias("own"), "whole")
    )
    folder = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).otherwise("")
    given = own.filter(F.col("path").rlike(LICENSE_FILE) | F.col("whole")).groupBy(folder.alias("above")).agg(F.max("own").alias("given"))
    folders = files.filter("path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(
        F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    ).alias("above")).distinct()
    nearest = above.join(given, "above").groupBy("folder").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("near")
    )
    rows = files.select("doc_id", "path", folder.alias("folder"))
    same = rows["doc_id"].eqNullSafe(own["doc_id"]) & rows["path"].eqNullSafe(own["path"])
    joined = rows.join(own, same, "left").select(rows["doc_id"], rows["path"], "folder", "own").join(nearest, "folder", "left")
    return joined.select(
        "doc_id", "path", F.coalesce("own.license", "near.given.license").alias("license"),
        F.coalesce("own.cosine", "near.given.cosine").alias("cosine"),
        F.when(F.col("own").isNotNull(), "own").otherwise(F.col("near.above")).alias("origin"),
    )
