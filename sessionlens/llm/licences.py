"""Find the licence of every file in a tree of files.

1. The lines, sentences and paragraphs of a file that speak of licences, its
   opening comment and its whole text are compared with known statements and full
   licence texts by the cosine of their TF-IDF vectors.
2. A file that states no licence but reserves its rights, or names the owner of
   its copyright, grants nothing and inherits nothing.
3. Any other file inherits the licence of the nearest directory above it that
   holds a licence file, be it an unknown one.

All steps are DataFrame expressions and joins.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.storage import stored

#: Full texts of licences, by identifier.
TEXTS = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (package_files(__package__) / "licence_texts").iterdir() if f.name.endswith(".txt")}
#: What the Affero licence adds to the text of GPL-3.0.
AFFERO = """GNU Affero General Public License, Version 3, 19 November 2007. Remote Network Interaction: if you modify the Program, your
modified version must prominently offer all users interacting with it remotely through a computer network an opportunity to receive the
Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through some
standard or customary means of facilitating copying of software."""
_GNU_HEADER = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by "
    "the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
#: Licence identifiers with the statements by which files declare them, and the full texts.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license. See the LICENSE file in the project root for license information."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction, subject to the following conditions"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "You should have received a copy of the GNU General Public License along with this program."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("MIT", "MIT License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", TEXTS["Apache-2.0"][TEXTS["Apache-2.0"].rindex("Licensed under") :]),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GPL-2.0", _GNU_HEADER.format("program", "", "2")),
    ("GPL-3.0", _GNU_HEADER.format("program", "", "3")),
    ("LGPL-2.1", _GNU_HEADER.format("library", "Lesser ", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("library", "Lesser ", "3")),
    ("AGPL-3.0", _GNU_HEADER.format("program", "Affero ", "3")),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
                "with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MIT", TEXTS["MIT"][TEXTS["MIT"].index("Permission") : TEXTS["MIT"].index("The above")]),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    *((name, f"SPDX-License-Identifier: {name}") for name in sorted({*TEXTS, "AGPL-3.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "Unlicense"})),
    *sorted(TEXTS.items()),
    ("AGPL-3.0", TEXTS["GPL-3.0"] + AFFERO),
)
#: Least cosine to a statement.
COSINE = 0.75
#: Only passages with one of these speak of licences; single words, as line ends may part phrases.
CUES = ("licen", "permission", "redistribut", "domain")
#: What files without a licence say of their rights, the first that holds; marks and line ends may part the words.
RIGHTS = (
    ("LicenseRef-All-Rights-Reserved", r"(?i)\ball\W+rights\W+(are\W+)?reserved\b"),
    ("LicenseRef-Copyright-Notice", r"(?i)©|copyright(text)?[\s,:]*(\(c\)|(19|20)\d\d)|\(c\)\s*(19|20)\d\d"),
)
#: What a licence file states whose text is not recognised.
UNKNOWN = "LicenseRef-Unknown"
#: Names of files that state the licence of their directory; program code of such a name doesn't.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)(?!.*\.(c|cc|cpp|cs|css|go|h|java|js|json|kt|php|py|rb|rs|sh|swift|ts|xml|ya?ml)$)([-.].*)?$"
#: Those that speak for all of it, before others such as LICENSE-docs.
MAIN_FILE = r"(?i)^[a-z]+(\.(txt|md|rst))?$"


def _speaks(text: Column) -> Column:
    low = F.lower(text)
    found = F.lit(False)
    for cue in CUES:
        found = found | low.contains(cue)
    return found


def _rights(text: Column) -> Column:
    """The name in ``RIGHTS`` of what a text says of its rights, or null."""
    return F.coalesce(*[F.when(text.rlike(pattern), F.lit(name)) for name, pattern in RIGHTS])


def _terms(passage: Column) -> Column:
    """Distinct words and numbers; a passage is short, so each counts once."""
    return F.array_distinct(F.filter(F.split(F.lower(passage), r"[^\p{L}\p{N}]+"), lambda t: t != ""))


def _statement_terms(text: str) -> list[str]:
    return sorted({t for t in re.split(r"[\W_]+", text.lower()) if t})


def _passages(text: Column) -> Column:
    """Terms of all that is compared: lines, sentences, paragraphs, the opening comment and the whole text."""
    sentences = r"(?<=[.!?])\s+"
    lines = F.split(text, r"[\n\r]+|" + sentences)
    paragraphs = F.filter(F.split(text, r"\n[^\p{L}\p{N}\n]*\n|\r[^\p{L}\p{N}\r\n]*\r"), _speaks)
    joined = F.flatten(F.transform(paragraphs, lambda p: F.split(p, sentences)))
    marked = F.split(text, r"[\n\r](?=[ \t]*[\p{L}\p{N}])", 2)[0]
    parts = F.concat(lines, joined, paragraphs, F.array(marked, F.substring_index(text, "*/", 1), text))
    return F.array_distinct(F.transform(F.filter(parts, _speaks), _terms))


def _nearest(rows: DataFrame, templates: tuple[tuple[str, str], ...], cosine: float) -> DataFrame:
    """The licence stated by each ``row`` whose ``passages`` come close enough to a template.

    Terms weigh by how few templates hold them, so a file's licence depends on
    no other file.  A sparse join on terms adds up the products of weights.
    """
    statements = [(name, _statement_terms(text)) for name, text in sorted(templates)]
    seen = Counter(t for _, terms in statements for t in terms)
    idf = lambda t: math.log((len(statements) + 1) / (seen[t] + 1)) + 1
    # Under -1 stand the squares that add up to a passage's own length.
    products = {t: [(-1, idf(t) ** 2)] for t in list(seen)}
    for i, (_, terms) in enumerate(statements):
        norm = math.sqrt(sum(idf(t) ** 2 for t in terms))
        for t in terms:
            products[t].append((i, idf(t) ** 2 / norm))
    weights = rows.sparkSession.createDataFrame(list(products.items()), "term string, products array<struct<template: int, product: double>>")
    new = F.array(F.struct(F.lit(-1).alias("template"), F.lit(idf("") ** 2).alias("product")))

    terms = rows.select("row", F.posexplode("passages").alias("passage", "terms")).select("row", "passage", F.explode("terms").alias("term"))
    weighed = terms.join(F.broadcast(weights), "term", "left").select("row", "passage", F.inline(F.coalesce("products", new)))
    sums = weighed.groupBy("row", "passage", "template").agg(F.round(F.sum("product"), 9).alias("sum"))
    passages = sums.groupBy("row", "passage").agg(
        F.max(F.when(F.col("template") < 0, F.col("sum"))).alias("size"),
        F.max(F.when(F.col("template") >= 0, F.struct("sum", "template"))).alias("best"),
    )
    names = F.array(*[F.lit(name) for name, _ in statements])
    near = F.struct("size", (F.col("best.sum") / F.sqrt("size")).alias("cosine"), F.get(names, F.col("best.template")).alias("licence"))
    return passages.select("row", near.alias("near")).filter(F.col("near.cosine") >= cosine).groupBy("row").agg(F.max("near").alias("near"))


def find_licences(
    files: DataFrame,
    path: str = "path",
    content: str = "content",
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    cosine: float = COSINE,
) -> DataFrame:
    """Return ``file`` (struct of all columns but the content), ``licence``, ``cosine`` and ``found_in``.

    ``found_in`` is the file's own path if it states a licence or its rights, else
    the directory it inherits from, else null, as are the others.  Of several
    statements the longest counts, as a full text says more than a mention; then
    the closest, and among equals the last licence by name.
    Rights count only where no licence is stated, under a name of ``RIGHTS`` and
    without a cosine; so does ``UNKNOWN``, for licence files that reserve no rights.
    Of several licence files in a directory one without a suffix to its name
    counts first, and a recognised one before an unknown one.  Paths part at
    slashes; a null path has no directory and inherits nothing.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in files.columns if c != content]).alias("file")
    text, place = F.col(content).cast("string"), F.col(path).cast("string")
    passages = F.when(_speaks(text), _passages(text)).otherwise(F.array().cast("array<array<string>>"))
    folder = F.when(place.contains("/"), F.regexp_replace(place, r"/[^/]*$", "")).when(place.isNotNull(), "")
    name = F.element_at(F.split(place, "/"), -1)
    stating = F.coalesce(name.rlike(LICENCE_FILE), F.lit(False))
    rows = stored(
        files.select(others, place.alias("path"), folder.alias("folder"), stating.alias("stating"), name.rlike(MAIN_FILE).alias("main"), passages.alias("passages"), _rights(text).alias("rights"),
                     F.monotonically_increasing_id().alias("row")),
        "licence-passages",
    )

    said = F.when(F.col("stating") & ~F.col("rights").eqNullSafe(RIGHTS[0][0]), F.lit(UNKNOWN)).otherwise(F.col("rights"))
    none = F.lit(None).cast("double")
    rights = F.when(said.isNotNull(), F.struct(none.alias("size"), none.alias("cosine"), said.alias("licence")))
    rows = rows.join(_nearest(rows, templates, cosine), "row", "left").withColumn("own", F.coalesce("near", rights))
    own = stored(rows.select("file", "path", "folder", "stating", "main", "own"), "licence-statements")

    stated = own.filter("stating and folder is not null")
    stated = stated.groupBy(F.col("folder").alias("above")).agg(F.max(F.struct("main", "own"))["own"].alias("own"))
    wanting = own.filter("own is null and folder is not null").select("folder").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    reached = wanting.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(stated, "above")
    inherited = reached.groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "own")).alias("nearest"))
    result = own.join(inherited, "folder", "left")
    licence = F.coalesce("own", F.col("nearest.own"))
    where = F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("nearest.above"))
    return result.select("file", licence["licence"].alias("licence"), licence["cosine"].alias("cosine"), where.alias("found_in"))
