"""Licences of files: by an SPDX tag, by the likeness of their texts and notices to
known ones, or from the nearest directory above that has a licence file.

Texts are sparse TF-IDF vectors over words, and the highest cosine names the licence.
The whole of a licence file, and a permission text within any file, is compared with
the full licence texts in ``licence_texts``; every line and paragraph that speaks of a
licence is compared with the notices files usually carry. Equal passages are compared
once, however many files have them.
"""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.session import new_run_dir

LEAST_COSINE = 0.6
# Any long English text has a cosine of up to 0.53 with a full licence text.
LEAST_TEXT_COSINE = 0.8
LICENCE_LINE = (
    r"(?i)licen[cs]e|copying|public domain|all rights reserved|permission is hereby granted|"
    r"permission to use, copy|redistribution and use|\bA?L?GPL|\bCC[ -](BY|0)"
)
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-._][^/]*)?$"
# A line break, then nothing but marks and blanks up to another: the gap between paragraphs,
# also within a comment.
PARAGRAPH_GAP = r"\n[^\p{L}\p{N}]*\n"
PERMISSION_START = (
    r"(?is)(?:redistribution\W+and\W+use\W+in\W+source|permission\W+is\W+hereby\W+granted\W+free|permission\W+to\W+use\W+copy\W+modify).*"
)
PERMISSION_END = r"(?i)such\W+damage|dealings\W+in\W+the\W+software|performance\W+of\W+this\W+software"
_SPDX_ID = r"\(*[A-Za-z0-9]+(?:[-.:][A-Za-z0-9]+)*\+?\)*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"

# How notices name each licence, by SPDX identifier.
NAMES = {
    "0BSD": ("BSD Zero Clause License", "0BSD License"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "Modified BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC-BY-SA-3.0": ("CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0 Unported License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero 1.0 Universal License"),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "GFDL-1.2": ("GNU Free Documentation License, version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, version 1.3",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL-2.0", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL-3.0", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, version 1.1",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0",),
    "Unlicense": ("The Unlicense",),
    "Zlib": ("zlib License",),
}
PHRASES = ("{}", "Licensed under {}.", "Released under the {}.", "This work is licensed under the {}.", "Distributed under the terms of the {}.")

_GNU = (
    "This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation; "
)
_GNU_ENDS = ("version {version} of the License", "either version {version} of the License, or (at your option) any later version.")
_GNU_HEADERS = {
    "AGPL-3.0": ("program", "Affero General Public License", "3"),
    "GPL-2.0": ("program", "General Public License", "2"),
    "GPL-3.0": ("program", "General Public License", "3"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("library", "Lesser General Public License", "3"),
}
# The paragraphs that licences ask to put at the top of files.
HEADERS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "http://www.boost.org/LICENSE_1_0.txt)",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
        "this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _notice_vectors(notices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per notice, term: its share of the notice's unit vector; and the weight of each
    term, by the number of licences that use it. ``notices`` has license and notice; the table is a constant of the caller."""
    rows = [(r["license"], n, r["terms"]) for n, r in enumerate(notices.select("license", _terms(F.col("notice")).alias("terms")).collect())]
    licences = {license_name for license_name, _, _ in rows}
    found = Counter(term for _, term in {(license_name, term) for license_name, _, terms in rows for term in terms})
    weight = {term: 1 + math.log((1 + len(licences)) / (1 + n)) for term, n in found.items()}
    vectors = []
    for license_name, number, terms in rows:
        parts = {term: n * weight[term] for term, n in Counter(terms).items()}
        norm = math.sqrt(sum(v * v for v in parts.values()))
        vectors += [(license_name, number, term, value / norm) for term, value in parts.items()]
    spark = notices.sparkSession
    return (
        spark.createDataFrame(vectors, "license string, notice int, term string, part double"),
        spark.createDataFrame(list(weight.items()) + [("", 1 + math.log(1 + len(licences)))], "term string, weight double"),
    )


def match_notices(passages: DataFrame, notices: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """The best licence of each distinct ``passage``: passage_key (its MD5 hash),
    license and cosine, for those of ``least_cosine`` or more; ties go to the first
    licence by name. A term in no notice weighs as much as the rarest."""
    vectors, weights = _notice_vectors(notices)
    rarest = weights.where("term = ''").first()["weight"]
    counted = (
        passages.select(F.md5("passage").alias("passage_key"), "passage")
        .dropDuplicates(["passage_key"])
        .select("passage_key", F.explode(_terms(F.col("passage"))).alias("term"))
        .groupBy("passage_key", "term")
        .count()
        .join(weights, "term", "left")
        .withColumn("value", F.col("count") * F.coalesce("weight", F.lit(rarest)))
    )
    norms = counted.groupBy("passage_key").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    dots = counted.join(vectors, "term").groupBy("passage_key", "license", "notice").agg(F.sum(F.col("value") * F.col("part")).alias("dot"))
    cosine = F.round(F.col("dot") / F.col("norm"), 9)
    return (
        dots.join(norms, "passage_key")
        .withColumn("cosine", cosine)
        .where(F.col("cosine") >= least_cosine)
        .groupBy("passage_key")
        .agg(F.min(F.struct((-F.col("cosine")).alias("c"), "license")).alias("best"))
        .select("passage_key", F.col("best.license").alias("license"), (-F.col("best.c")).alias("cosine"))
    )


def permission_texts(text: Column) -> Column:
    """Every permission text within a text, however long: from its opening words to the
    first closing words after them. The text is first cut after all closing words, so that
    it is read only once."""
    ended = F.regexp_replace(F.translate(text, "\0", " "), PERMISSION_END, "$0\0")
    pieces = F.split(ended, "\0")
    found = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.regexp_extract(piece, PERMISSION_START, 0))
    return F.array_remove(found, "")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def default_notices(like: DataFrame) -> DataFrame:
    """The short notices and file headers of common licences."""
    rows = [(key, phrase.format(name)) for key, names in NAMES.items() for name in names for phrase in PHRASES]
    rows += [(key, text) for key, texts in HEADERS.items() for text in texts]
    for key, (what, name, version) in _GNU_HEADERS.items():
        rows += [(key, (_GNU + end).format(what=what, name=name, version=version)) for end in _GNU_ENDS]
    return like.sparkSession.createDataFrame(rows, "license string, notice string")


def full_texts(like: DataFrame) -> DataFrame:
    """The full texts of common licences."""
    files = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    return like.sparkSession.createDataFrame([(f.stem, f.read_text("utf-8")) for f in files], "license string, notice string")


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", notices: DataFrame | None = None) -> DataFrame:
    """The licence of each file.

    Returns, for each row, path, license, cosine and licensed_by: the path itself if
    its own text names a licence, otherwise the licence file in the nearest directory
    above, ties by path. All three are null if there is neither. In a text, the first
    SPDX tag counts before a full licence text, and that before a notice; a tag's
    expression is returned as written, with a cosine of 1. A null path inherits
    nothing; a null text names nothing; rows with the same path and different texts are
    told apart."""
    notices = notices if notices is not None else default_notices(files)
    value = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<string>")
    speaks = value.rlike(LICENCE_LINE)
    lines = F.filter(F.concat(F.split(value, "\n"), F.split(value, PARAGRAPH_GAP)), lambda part: part.rlike(LICENCE_LINE))
    is_licence_file = F.coalesce(F.col(path).rlike(LICENCE_FILE), F.lit(False))
    whole = F.when(is_licence_file & value.rlike(r"[\p{L}]"), F.array(value)).otherwise(none)
    permissions = F.when(speaks, permission_texts(value)).otherwise(none)
    scanned = files.select(
        F.col(path).alias("path"),
        F.xxhash64(value).alias("content"),
        F.when(speaks, F.array_distinct(lines)).otherwise(none).alias("lines"),
        F.array_distinct(F.concat(whole, permissions)).alias("texts"),
        F.when(speaks, F.regexp_extract(value, SPDX_TAG, 1)).otherwise("").alias("tag"),
    )
    # Written, so that the texts are searched once and not again for each use below.
    root = new_run_dir(files.sparkSession, "licences")
    scanned.write.parquet(f"{root}/scanned")
    rows = files.sparkSession.read.schema(scanned.schema).parquet(f"{root}/scanned")

    def matched(column: str, known: DataFrame, least_cosine: float, rank: int) -> DataFrame:
        passages = rows.select("path", "content", F.explode(column).alias("passage"))
        best = match_notices(passages, known, least_cosine)
        keyed = passages.select("path", "content", F.md5("passage").alias("passage_key"))
        return keyed.join(best, "passage_key").select("path", "content", F.lit(rank).alias("rank"), "license", "cosine")

    tagged = rows.where("tag != ''").select("path", "content", F.lit(0).alias("rank"), F.col("tag").alias("license"), F.lit(1.0).alias("cosine"))
    named_by = tagged.union(matched("texts", full_texts(files), LEAST_TEXT_COSINE, 1)).union(matched("lines", notices, LEAST_COSINE, 2))
    own = named_by.groupBy("path", "content").agg(F.min(F.struct("rank", (-F.col("cosine")).alias("c"), "license")).alias("own"))
    named = own.where(F.col("path").rlike(LICENCE_FILE)).select(_directory(F.col("path")).alias("above"), F.struct("path", "own").alias("giver"))
    givers = named.groupBy("above").agg(F.min("giver").alias("giver"))

    # Directories, not files, look for a licence above: a full one costs one row.
    directories = rows.where("path is not null").select(_directory(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    depths = F.sequence(F.lit(0), F.size(parts))
    above = directories.select(
        "directory", F.posexplode(F.transform(depths, lambda k: F.array_join(F.slice(parts, 1, k), "/"))).alias("depth", "above")
    )
    nearest = above.join(givers, "above").groupBy("directory").agg(F.max_by("giver", "depth").alias("giver"))

    found = rows.select("path", "content").join(
        own.withColumnsRenamed({"path": "p", "content": "c"}), F.col("path").eqNullSafe(F.col("p")) & (F.col("content") == F.col("c")), "left"
    )
    found = found.select("path", "own", _directory(F.col("path")).alias("directory")).join(nearest, "directory", "left")
    chosen = F.coalesce("own", "giver.own")
    return found.select(
        F.col("path").alias(path),
        chosen["license"].alias("license"),
        (-chosen["c"]).alias("cosine"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("giver.path")).alias("licensed_by"),
    )
