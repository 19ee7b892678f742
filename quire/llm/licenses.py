"""Licences of files: notices matched to templates, then inherited by directory.

Whole files, comments and paragraphs are compared with full licence texts, their
titles and usual headers, and single sentences with short notices, by the cosine
of sparse TF-IDF vectors. A file without a notice of its own has the licence of
the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from math import log, sqrt
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.stored import numbered, stored

# Usual short notices, by SPDX identifier where there is one.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-1.1": "Licensed under the Apache License, Version 1.1",
    "MIT": "Released under the MIT License",
    "BSD-3-Clause": "Use of this source code is governed by the BSD 3-Clause License",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0 short": "Released under GPL v2",
    "GPL-3.0 short": "Released under GPL v3",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "LGPL-2.1": "This library is licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
    "Proprietary": "All rights reserved",
}
_GNU = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}
 as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."""
_CC = "Creative Commons Attribution{} 4.0 International Public License"
# Titles and usual headers. A template's name is a licence, then what it is.
HEADERS = {
    "Apache-2.0 title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
 compliance with the License. You may obtain a copy of the License at""",
    "MIT title": "The MIT License (MIT)",
    "MIT header": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
 associated documentation files (the "Software"), to deal in the Software without restriction, including without
 limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
 and to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    "BSD-2-Clause title": "BSD 2-Clause License",
    "BSD-3-Clause title": "BSD 3-Clause License",
    "GPL-2.0 title": "GNU General Public License Version 2, June 1991",
    "GPL-2.0 header": _GNU.format("program", "General Public License", 2),
    "GPL-3.0 title": "GNU General Public License Version 3, 29 June 2007",
    "GPL-3.0 header": _GNU.format("program", "General Public License", 3),
    "AGPL-3.0 title": "GNU Affero General Public License Version 3, 19 November 2007",
    "AGPL-3.0 header": _GNU.format("program", "Affero General Public License", 3),
    "LGPL-2.1 title": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-2.1 header": _GNU.format("library", "Lesser General Public License", 2.1),
    "LGPL-3.0 title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "LGPL-3.0 header": _GNU.format("library", "Lesser General Public License", 3),
    "MPL-2.0 title": "Mozilla Public License Version 2.0",
    "MPL-2.0 header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
 MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "CC-BY-4.0 title": _CC.format(""),
    "CC-BY-SA-4.0 title": _CC.format("-ShareAlike"),
    "CC-BY-NC-4.0 title": _CC.format("-NonCommercial"),
    "CC-BY-ND-4.0 title": _CC.format("-NoDerivatives"),
    "CC-BY-NC-SA-4.0 title": _CC.format("-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0 title": _CC.format("-NonCommercial-NoDerivatives"),
    "CC0-1.0 title": "Creative Commons Legal Code CC0 1.0 Universal",
}
# Least cosine of a file, comment or paragraph with a full text, title or header.
LEAST_WHOLE = 0.85
SPDX = r"SPDX-License-Identifier:\s*\(?([A-Za-z0-9.+-]+?)(?:-only|-or-later|\+)?(?![A-Za-z0-9.+-])"
# Starts of comment lines, and lines that are none.
MARK = r"(?://+|/\*+|\*+/?|#+|;+|--+|<!--|%+)"
COMMENT_MARK = rf"(?m)^[ \t]*{MARK}[ \t]?"
NO_COMMENT = rf"(?m)^(?![ \t]*{MARK}).*$"
BLOCK_COMMENT = r"(?s)/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}"
# Words of which each full text, title and header holds one.
CUE = r"(?i)licen[sc]e|rights reserved|public domain|copyright|creative commons|spdx"
SENTENCE_END = r"\n|(?<=[.!?;])(?<!\b[vV]\.)\s"
TERM = r"[\p{L}\p{N}]+(?:\.[0-9]+)*"
# Words that tell the licences of a family apart, as their versions do.
VARIANTS = ["affero", "lesser", "nc", "nd", "noderivatives", "noncommercial", "sa", "sharealike"]
# Template words that are common in any text.
COMMON = {"all", "by", "code", "is", "of", "or", "source", "terms", "the", "this", "to", "under", "use", "work"}
# "v3" and "v. 3" are read as "3".
VERSION_MARK = r"\bv\.? ?(?=[0-9])"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\.[a-z]+)?$"


def terms_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+(?:\.[0-9]+)*", re.sub(VERSION_MARK, "", text.lower()))


def template_vectors(templates: Mapping[str, str]) -> tuple[dict[str, float], float, dict[str, dict[str, float]]]:
    """Inverse document frequency of each template term, that of any other
    term, and each template's TF-IDF vector of length 1."""
    terms = {name: terms_of(text) for name, text in templates.items()}
    count = len(templates)
    known = {t: log((1 + count) / (1 + sum(t in ts for ts in terms.values()))) + 1 for ts in terms.values() for t in ts}
    vectors = {}
    for name, ts in terms.items():
        raw = {t: ts.count(t) * known[t] for t in ts}
        norm = sqrt(sum(v * v for v in raw.values()))
        vectors[name] = {t: v / norm for t, v in raw.items()}
    return known, log(1 + count) + 1, vectors


def needed_terms(templates: Mapping[str, str], least: float) -> set[str]:
    """Terms of which a text must hold one to reach the cosine ``least`` with any
    template: without them, the rest of each template's vector is shorter than that."""
    needed = set()
    for vector in template_vectors(templates)[2].values():
        rest = sum(w * w for w in vector.values())
        for term, weight in sorted(vector.items(), key=lambda item: (item[0] in COMMON, -item[1])):
            if rest < least * least:
                break
            needed.add(term)
            rest -= weight * weight
    return needed


def notices(text: str | Column, templates: Mapping[str, str] = TEMPLATES, least: float = 0.6) -> Column:
    """The sentences of a text that can match a template or name an SPDX identifier."""
    text = F.col(text) if isinstance(text, str) else text
    words = "|".join(map(re.escape, sorted(needed_terms(templates, least))))
    cue = rf"(?iu)spdx|(?<![\p{{L}}\p{{N}}])v?(?:{words})(?![\p{{L}}\p{{N}}])"
    return F.when(text.rlike(cue), F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(cue)))


def agreement(templates: Mapping[str, str]) -> list[tuple[str, list[str], list[str]]]:
    """Each template's name, the spellings of its licence's version if it states it, and
    its words among ``VARIANTS``."""
    rows = []
    for name, text in templates.items():
        terms, version = set(terms_of(text)), re.search("[0-9]+(?:[.][0-9]+)?", name.partition(" ")[0].replace("CC0", ""))
        spellings = {version[0], version[0].removesuffix(".0")} if version else set()
        rows.append((name, sorted(spellings) if spellings & terms else [], [v for v in VARIANTS if v in terms]))
    return rows


def full_texts() -> dict[str, str]:
    """Template texts of whole licences, their titles and headers."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return HEADERS | {f"{f.stem} text": f.read_text("utf-8") for f in files}


def passages(text: str | Column) -> Column:
    """A text that mentions a licence, and its comments and paragraphs that do,
    all without comment marks."""
    text = F.col(text) if isinstance(text, str) else text
    bare = F.regexp_replace(text, COMMENT_MARK, "")
    comments = F.concat(F.split(text, NO_COMMENT), F.regexp_extract_all(text, F.lit(BLOCK_COMMENT), F.lit(0)))
    found = F.concat(F.array(bare), F.split(bare, r"\n[ \t\r]*\n"),
                     F.transform(comments, lambda c: F.regexp_replace(c, COMMENT_MARK, "")))
    return F.when(text.rlike(CUE), F.array_distinct(F.filter(found, lambda s: s.rlike(CUE))))


def match_notices(sentences: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = 0.6) -> DataFrame:
    """``notice, license, score`` of each distinct ``notice`` whose cosine with
    its best template is at least ``least``; ties go to the later name. Only templates
    count whose version is in the notice and whose ``VARIANTS`` are the same. Of a
    template's name, the part before a space is the licence."""
    spark = sentences.sparkSession
    known, other, vectors = template_vectors(templates)
    # A few terms for each template: fixed tables, whatever the corpus size.
    idf = spark.createDataFrame(list(known.items()), "term string, idf double")
    template = spark.createDataFrame([(t, name, w) for name, v in vectors.items() for t, w in v.items()],
                                     "term string, license string, part double")
    # Notices can be whole files, so their terms are grouped by digest.
    distinct = sentences.select(F.sha2("notice", 256).alias("digest"), "notice").dropDuplicates(["digest"])
    words = F.regexp_extract_all(F.regexp_replace(F.lower("notice"), VERSION_MARK, ""), F.lit(TERM), F.lit(0))
    terms = (distinct.select(F.col("digest").alias("notice"), F.explode(words).alias("term"))
             .groupBy("notice", "term").agg(F.count("*").alias("n")).join(F.broadcast(idf), "term", "left")
             .select("notice", "term", (F.col("n") * F.coalesce("idf", F.lit(other))).alias("weight")))
    norms = terms.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    products = terms.join(F.broadcast(template), "term").groupBy("notice", "license").agg(
        F.sum(F.col("weight") * F.col("part")).alias("product"))
    agree = spark.createDataFrame(agreement(templates), "license string, versions array<string>, variants array<string>")
    close = products.join(norms, "notice").select(
        F.col("notice").alias("digest"), "license", (F.col("product") / F.col("norm")).alias("score")).where(F.col("score") >= least)
    variants = F.filter(F.array(*map(F.lit, VARIANTS)), lambda v: F.array_contains("words", v))
    agreed = close.join(F.broadcast(agree), "license").join(distinct.select("digest", "notice", words.alias("words")), "digest").where(
        ((F.size("versions") == 0) | F.arrays_overlap("versions", "words")) & (F.col("variants") == variants))
    best = agreed.groupBy("digest").agg(F.max(F.struct("score", "license")).alias("best"))
    return best.join(distinct, "digest").select(
        "notice", F.substring_index("best.license", " ", 1).alias("license"), "best.score")


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  templates: Mapping[str, str] = TEMPLATES, least: float = 0.6,
                  id_col: str | None = None) -> DataFrame:
    """Licences by ``templates`` (short notices), full texts, titles, headers and
    SPDX lines; "Proprietary" counts only where no other licence matches.

    One row per row of ``files``: ``doc_id`` if there is an ``id_col`` (several
    files may share a path), ``path``, ``license`` and ``score`` of its
    best notice, and ``inherited_from``, the directory whose licence file gave
    them if the file has no notice. Paths are separated by ``/``. NULL texts and
    paths have no notice and no directory. Other columns are not read."""
    ids = [F.col(id_col).alias("doc_id")] if id_col else []
    placed, _ = numbered(files.select(*ids, F.col(path_col).alias("path"), notices(text_col, templates, least).alias("notices"),
                                      passages(text_col).alias("passages")))
    found = stored(placed.where(F.size("notices") > 0).select("row", "path", F.explode("notices").alias("notice")))
    whole = stored(placed.where(F.size("passages") > 0).select("row", "path", F.explode("passages").alias("notice")))
    named = found.select("row", "path", F.regexp_extract("notice", SPDX, 1).alias("license"), F.lit(1.0).alias("score"))
    matched = (found.join(match_notices(found, templates, least), "notice")
               .unionByName(whole.join(match_notices(whole, full_texts(), LEAST_WHOLE), "notice")).drop("notice")
               .unionByName(named.where("license != ''")))
    own = stored(matched.groupBy("row", "path").agg(F.max(F.struct(
        (F.col("license") != "Proprietary").alias("open"), "score", "license")).alias("own")))
    parts = F.split("path", "/")
    directory = F.array_join(F.slice(parts, F.lit(1), F.greatest(F.lit(0), F.size(parts) - 1)), "/")
    declared = own.where(F.element_at(parts, -1).rlike(LICENSE_FILE)).groupBy(directory.alias("directory")).agg(
        F.max("own").alias("given"))
    paths = stored(placed.drop("notices", "passages").join(own.select("row", "own"), "row", "left"))
    # Files of a directory share their ancestors, so these are looked up once for each directory.
    folders = paths.where("own IS NULL AND path IS NOT NULL").select(directory.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
            n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("directory")))).alias("up"))
    nearest = above.join(declared, F.col("up.directory") == F.col("directory")).groupBy("folder").agg(
        F.max(F.struct("up.depth", "directory", "given")).alias("nearest"))
    chosen = F.coalesce("own", "nearest.given")
    return paths.join(nearest, F.col("own").isNull() & (directory == F.col("folder")), "left").select(
        "row", *["doc_id" for _ in ids], "path", chosen["license"].alias("license"), chosen["score"].alias("score"),
        F.when(F.col("own").isNull(), F.col("nearest.directory")).alias("inherited_from"))
