"""Find license notices in documents.

A template retrieves the places where it may stand by MinHash: texts and
templates are cut into overlapping windows of word shingles, and a window's
signature is the least hash under several orders, one order a band. A template
with fewer shingles than a window is compared with windows of its own length.
Each place found is then checked exactly: the share of the template's shingles
that stand there.

Notices of one family differ in a word or two, such as the version, so several
of their templates match one notice. The one that matches best there counts.
Identifiers in SPDX-License-Identifier lines are taken as they stand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens.llm.text import bound, words
from saleslens.sources.tables import read_table

#: Notices by SPDX identifier. The long ones are the openings that every copy has.
_GNU = ("This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
        "as published by the Free Software Foundation; either version {version} of the License, or (at your option) "
        "any later version.")
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0-or-later": [_GNU.format(work="program", name="General Public License", version="2")],
    "GPL-3.0-or-later": [_GNU.format(work="program", name="General Public License", version="3")],
    "LGPL-2.1-or-later": [_GNU.format(work="library", name="Lesser General Public License", version="2.1")],
    "LGPL-3.0-or-later": [_GNU.format(work="library", name="Lesser General Public License", version="3")],
    "AGPL-3.0-or-later": [_GNU.format(work="program", name="Affero General Public License", version="3")],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
}
#: Notices that continue another license's notice, which then isn't one of its own.
CONTINUES = {"BSD-3-Clause": "BSD-2-Clause"}
#: Words within which two matches can be one notice, and one can continue another.
SAME_NOTICE, NEXT_CLAUSE = 30, 150
_SPDX_LINE = (r"SPDX-License-Identifier:[ \t]*"
              r"(\(*+[A-Za-z0-9.+-]++\)*+(?: ++(?:OR|AND|WITH) ++\(*+[A-Za-z0-9.+-]++\)*+)*+)")
SHINGLE = 5
#: Shingles in a window and from one window to the next. A template of at
#: least WINDOW + STEP - 1 shingles holds a whole window of any text with it,
#: which then collides for certain; a copy with one word changed (5 of the
#: shingles) still has windows before and after.
WINDOW, STEP = 8, 4


#: Punctuation and symbols at either end of a word. A run is tried from its start only.
_WORD_ENDS = r"(?<![^\x20\x09-\x0D])[\p{P}\p{S}]++|(?<![\p{P}\p{S}])[\p{P}\p{S}]++(?![^\x20\x09-\x0D])"


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order. Letters are lower-cased;
    punctuation around words does not count, nor do comment marks."""
    return bound(words(F.regexp_replace(F.lower(text), _WORD_ENDS, "")), lambda w: F.when(F.size(w) >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[w[i + j] for j in range(SHINGLE)])))
        .otherwise(F.array().cast("array<bigint>")))


def signature(window: Column) -> Column:
    """The shingle that is least under each of four orders: by hash up and
    down, and by the hash with its lower half turned over up and down."""
    turned = F.transform(window, lambda h: h.bitwiseXOR(F.lit(0x5555555555555555)))
    back = lambda h: h.bitwiseXOR(F.lit(0x5555555555555555))
    return F.array(F.array_min(window), F.array_max(window), back(F.array_min(turned)), back(F.array_max(turned)))


def best_of_family(matches: Column) -> Column:
    """Leave out matches where a related license matches the same notice better."""
    family = lambda m: F.regexp_extract(m["license"], "^[AL]?(GPL)", 1)

    def better(m: Column, o: Column) -> Column:
        apart = o["position"] - m["position"]
        closer = (family(m) != "") & (family(m) == family(o)) & (F.abs(apart) <= SAME_NOTICE) & (o["share"] > m["share"])
        longer = [(m["license"] == first) & (o["license"] == more) & apart.between(0, NEXT_CLAUSE)
                  for more, first in CONTINUES.items()]
        return reduce(Column.__or__, longer, closer)

    return F.filter(matches, lambda m: ~F.exists(matches, lambda o: better(m, o)))


def declared(text: Column) -> Column:
    """Identifiers in SPDX lines; exceptions after WITH are no licenses."""
    expressions = F.regexp_extract_all(text, F.lit(_SPDX_LINE), F.lit(1))
    names = F.flatten(F.transform(expressions, lambda e: F.regexp_extract_all(
        F.regexp_replace(e, r"\bWITH +\S+", ""), F.lit(r"[A-Za-z0-9.+-]*[A-Za-z0-9+]"), F.lit(0))))
    return F.array_except(F.coalesce(names, F.array().cast("array<string>")), F.array(F.lit("OR"), F.lit("AND")))


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least_share: float = 0.8) -> DataFrame:
    """One row per document: doc_id, licenses (identifiers found, sorted),
    matches (identifier, share of the template's shingles present, and word
    position of the place where the template was met first) and declared
    (identifiers in SPDX lines, which ``licenses`` holds too).

    Null texts and texts under five words have none. Repeated rows get equal
    answers. ``templates`` is a table that the library or its user writes, so
    its hashes stand in the query as constants.
    """
    spark = docs.sparkSession
    known = [(name, text) for name, texts in templates.items() for text in texts]
    every_window = F.when(F.size("h") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("h") - WINDOW + 1), lambda i: signature(F.slice("h", i, WINDOW))))
    rows = (spark.createDataFrame(known, "name string, text string").withColumn("h", shingles(F.col("text")))
            .select("name", "h", every_window.alias("windows")).where(F.size("h") > 0).collect())
    constant = lambda values: F.array(*[F.lit(v) for v in values]).cast("array<bigint>")
    in_long = {k for r in rows for w in r["windows"] or [] for k in w}
    in_short = {k for r in rows if not r["windows"] for k in r["h"]}

    def places(h: Column) -> Column:
        """Positions of windows that share a band with a template. A band's
        value is a shingle of the window, so only windows that hold such a
        shingle of a template need a signature."""
        held = lambda keys: F.filter(F.transform(h, lambda k, i: F.when(k.isin(keys), i)), lambda i: i.isNotNull())
        of_shingle = lambda i: F.sequence(F.floor(F.greatest(F.lit(0), i - WINDOW + STEP) / STEP), F.floor(i / STEP))
        near = bound(held(in_long), lambda found: F.when(F.size(found) > 0, F.filter(
            F.transform(F.array_distinct(F.flatten(F.transform(found, of_shingle))), lambda w: (w * STEP).cast("int")),
            lambda p: F.exists(signature(F.slice(h, p + 1, WINDOW)), lambda k: k.isin(in_long)))))
        # A window as long as a short template holds it alone: its shingles are its signature.
        return F.concat(F.coalesce(near, F.array().cast("array<int>")), held(in_short))

    def match(h: Column, at: Column, r) -> Column:
        own, n = constant(r["h"]), len(set(r["h"]))
        around = lambda p: F.slice(h, F.greatest(F.lit(1), p + 1 - n), 2 * n + WINDOW)
        shares = F.transform(at, lambda p: F.struct(
            (F.size(F.array_intersect(around(p), own)) / n).alias("share"), (-p).alias("before")))
        best = F.array_max(shares)
        return F.struct(F.lit(r["name"]).alias("license"), best["share"].alias("share"), (-best["before"]).alias("position"))

    def verified(both: Column) -> Column:
        h, at = both["h"], both["at"]
        found = F.array(*[match(h, at, r) for r in rows])
        return F.when(F.size(at) > 0, bound(F.filter(found, lambda m: m["share"] >= least_share), best_of_family))

    found = bound(shingles(F.col("text")), lambda h: bound(F.struct(h.alias("h"), places(h).alias("at")), verified))
    none = F.array().cast("array<struct<license:string,share:double,position:int>>")
    return docs.select("doc_id", F.coalesce(found, none).alias("matches"), declared(F.col("text")).alias("declared")).select(
        "doc_id", F.array_sort(F.array_union("matches.license", "declared")).alias("licenses"), "matches", "declared")


def document_licenses(spark, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
