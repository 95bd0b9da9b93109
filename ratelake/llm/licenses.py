"""Licence scan: parts of texts compared with licence templates by word bigrams.

Texts and templates are normalised alike. The Dice coefficient of two bigram sets can only reach a
threshold if their sizes are close enough, so each size has a short list of templates to compare.
Licences differ in single words: a part must have just the version numbers and the words for variants
that its template has.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST = 0.8
#: Usual notices of common licences, by SPDX name. "BSD" stands for wording that several BSD licences share.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright and related rights to this work to the public domain worldwide."),
]


#: Names of common licences.
NAMES = [
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 License"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("MPL-2.0", "Mozilla Public License 2.0"), ("EPL-2.0", "Eclipse Public License 2.0"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"), ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("GPL-2.0", "GNU General Public License, version 2"), ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-2.0", "GPL version 2"), ("GPL-3.0", "GPL version 3"), ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "Creative Commons Zero 1.0 license"), ("Unlicense", "The Unlicense"),
]
#: Creative Commons licences exist for each of these variants and versions.
VARIANTS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _short, _long in VARIANTS.items():
    for _version in ("3.0", "4.0"):
        NAMES += [(f"CC-{_short}-{_version}", f"{_form} {_version}{_end}") for _form, _end in (
            (f"CC {_short}", ""), (f"Creative Commons {_long}", ""), (f"Creative Commons {_long}", " License"),
            (f"Creative Commons {_long}", " International License"), (f"Creative Commons {_long}", " Unported License"))]
TEMPLATES += [(_id, _name) for _id, _name in NAMES]
TEMPLATES += [(_id, f"SPDX-License-Identifier: {_id}") for _id in dict.fromkeys(i for i, _ in NAMES)]
#: References to a licence by name, which may stand anywhere in a line.
REFERENCES = [(_id, f"under {_article}{_name}") for _id, _name in NAMES for _article in ("", "the ", "a ", "the terms of the ")]

#: Texts and lines without any of these hold no notice.
HINT = r"(?i)licen[cs]|redistribut|permission|warrant|public domain|creative commons|\bgpl|\bcc.by|\bcc0"
#: How all texts are normalised, after lower-casing: one word for each version, with "2" for "2.0".
RULES = [(r"(\d)\.0(?!\d)", r"\1"), (r"(\d)\.(\d)", r"\1p\2"), (r"(\b|(?<=gpl))v(ersion|er)?\.? ?(?=\d)", " version "), ("licence", "license"), ("[^a-z0-9]+", " ")]
#: Words that tell licences apart.
MARK = r"\d{1,2}(p\d+)?|sharealike|sa|noncommercial|nc|noderivatives|noderivs|nd|lesser|affero|later|lgpl|agpl|mit|isc|bsd|apache|mozilla|mpl|eclipse|epl|unlicense"
#: Where sentences end within a line.
SENTENCE = r"(?<=[A-Za-z]{3}|\d|\))[.!?;]\s+"


def template_words(text: str) -> list[str]:
    """The normalised words of a template, as ``words`` gives them for a column."""
    text = text.lower()
    for pattern, by in RULES:
        text = re.sub(pattern, by, text)
    return text.strip().split(" ")


def words(text: Column) -> Column:
    """Normalised words: small letters and digits."""
    text = F.lower(text)
    for pattern, by in RULES:
        text = F.regexp_replace(text, pattern, by.replace("\\", "$"))
    return F.split(F.trim(text), " ")


def marks(found: list[str]) -> list[str]:
    """The words of a template that tell it apart from others."""
    return sorted({w for w in found if re.fullmatch(MARK, w)})


def _by_size(spark, templates: list[tuple[str, str]], least: float) -> tuple[DataFrame, int, int]:
    """For each size of a bigram set, the templates that can reach ``least``; and the smallest and largest such size."""
    rows: dict[int, list] = {}
    for name, text in templates:
        own = template_words(text)
        pairs = sorted({f"{a} {b}" for a, b in zip(own, own[1:])})
        # 2 * common / (n + m) is at most 2 * min(n, m) / (n + m).
        low, high = least / (2 - least) * len(pairs), (2 - least) / least * len(pairs)
        for n in range(int(low), int(high) + 2):
            if low <= n <= high:
                rows.setdefault(n, []).append((name, pairs, marks(own)))
    table = spark.createDataFrame(sorted(rows.items()), "n int, templates array<struct<name: string, pairs: array<string>, marks: array<string>>>")
    return table, min(rows), max(rows)


def _matched(parts: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """``parts`` (with words) that match a template, with its name and the score."""
    table, low, high = _by_size(parts.sparkSession, templates, least)
    w = F.col("words")
    pairs = F.array_distinct(F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1), lambda a, b: F.concat_ws(" ", a, b)))
    sized = (parts.where(F.size(w) > low).withColumn("pairs", pairs).withColumn("n", F.size("pairs")).where(F.col("n").between(low, high))
             .withColumn("marks", F.array_sort(F.array_distinct(F.filter(w, lambda x: x.rlike(f"^({MARK})$"))))))
    best = F.array_max(F.transform(F.filter("templates", lambda t: t["marks"] == F.col("marks")), lambda t: F.struct(
        (2 * F.size(F.array_intersect(t["pairs"], "pairs")) / (F.col("n") + F.size(t["pairs"]))).alias("score"), t["name"].alias("license"))))
    # The table has one row for each size that a template allows.
    return sized.join(F.broadcast(table), "n").withColumn("best", best).where(F.col("best.score") >= least).select("row", "doc_id", "unit", "place", "best.*")


def find_licenses(docs: DataFrame, least: float = LEAST) -> DataFrame:
    """The licence notices in every text: doc_id, unit, place, license and score, the Dice coefficient.

    ``unit`` is ``line``, or ``paragraph`` for several lines up to an empty one; ``place`` counts
    units of the text from 0. A line is compared as a whole and by its sentences, and every reference
    such as "under the MIT License" in it by itself. Each licence of a unit is reported once, with its
    best score; of templates with equal scores the greater name counts. Null and empty texts have no notice.
    Repeated rows are reported again and null ids pass through; other columns are not read.
    """
    texts = (docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(HINT))
             .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))
    key = ["row", "doc_id"]
    lines = (texts.select(*key, F.lit("line").alias("unit"), F.posexplode(F.split("text", r"\R")).alias("place", "part"))
             .where(F.col("part").rlike(HINT)))
    sentences = F.split("part", SENTENCE)
    pieces = lines.select(*key, "unit", "place", F.explode(F.when(F.size(sentences) > 1, F.array_append(sentences, F.col("part")))
                                                           .otherwise(F.array("part"))).alias("part"))
    blocks = (texts.where(F.col("text").rlike(r"\R\s*\R")).select(
        *key, F.lit("paragraph").alias("unit"), F.posexplode(F.split("text", r"\R\s*\R")).alias("place", "part"))
        .where(F.col("part").rlike(r"\S\s*\R\s*\S") & F.col("part").rlike(HINT)))
    whole = _matched(pieces.unionByName(blocks).select(*key, "unit", "place", words(F.col("part")).alias("words")), TEMPLATES, least)

    sizes = sorted({len(template_words(text)) for _, text in REFERENCES})
    normal = lines.where(F.col("part").rlike(r"(?i)\bunder\b")).select(*key, "unit", "place", words(F.col("part")).alias("all"))
    starts = F.filter(F.sequence(F.lit(1), F.size("all")), lambda i: F.element_at("all", i) == "under")
    references = normal.select("*", F.explode(starts).alias("start")).select("*", F.explode(F.array(*map(F.lit, sizes))).alias("size"))
    inside = _matched(references.where("start + size - 1 <= size(all)").select(*key, "unit", "place", F.slice("all", F.col("start"), F.col("size")).alias("words")),
                      REFERENCES, least)
    found = whole.unionByName(inside).groupBy(*key, "unit", "place", "license").agg(F.max("score").alias("score"))
    return found.select("doc_id", "unit", "place", "license", "score")
