"""Find license notices in texts by MinHash over overlapping windows.

A window of words retrieves a template if one of their MinHash values is equal;
then the template's shingles are counted in it exactly.  Of different licenses
found at one place, the one that accounts for most of its words is reported.
Windows have sizes that suit the templates.  A window can only share a value with a template if it holds
one of its shingles, so windows without any are never hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.staging import saved
from marketbars.sources.tables import read_table

SHINGLE = 5
CONTAINMENT = 0.8
# Bands of one value each.  A window with 80% of a template shares at least a fifth of all their shingles,
# so it misses the template with a probability of at most 0.8 ** 40, or 1 in 7,500.
BANDS = 40


def _stated(name: str) -> list[str]:
    """Sentences that put a work under a license by its name."""
    return [f"{verb} under the {name}." for verb in ("Released", "Licensed", "Distributed")]


def _gnu(name: str, version: str) -> dict[str, list[str]]:
    """Notices of one version of a GNU license, alone and with any later one."""
    by = "as published by the Free Software Foundation"
    return {
        "only": [
            f"This work is licensed under the GNU {name}, version {version}.",
            f"under the terms of the GNU {name} version {version} {by}.",
            f"under the terms of the GNU {name} {by}, version {version} of the License.",
        ],
        "or-later": [
            f"This work is licensed under the GNU {name}, version {version} or later.",
            f"under the terms of the GNU {name} {by}, either version {version} of the License, or (at your option) any later version.",
        ],
    }


GNU = {
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_CONDITIONS = (
    f"{BSD_GRANT}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"

# Common license notices by SPDX identifier.  Reserved rights have none, nor has a BSD notice cut off before the conditions that tell which it is.
TEMPLATES = {
    "Apache-2.0": [
        *_stated("Apache License, Version 2.0"),
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", MIT_GRANT, "Distributed under the MIT License."],
    **{f"{name}-{kind}": notices for name, kinds in GNU.items() for kind, notices in kinds.items()},
    "BSD-2-Clause": [*_stated("BSD 2-Clause License"), f"{BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"],
    "BSD-3-Clause": [
        *_stated("BSD 3-Clause License"),
        f"{BSD_CONDITIONS} 3. {BSD_NAMES} derived from this software without specific prior written permission.",
    ],
    "BSD-4-Clause": [
        f"{BSD_CONDITIONS} 3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
        f"This product includes software developed by the organization. 4. {BSD_NAMES}"
    ],
    "LicenseRef-BSD": [BSD_GRANT],
    "ISC": [
        *_stated("ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\""
    ],
    "Unlicense": [*_stated("Unlicense"), "This is free and unencumbered software released into the public domain."],
    "Zlib": [
        *_stated("zlib License"),
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0", "made available under the terms of the Eclipse Public License v2.0"],
    "MPL-2.0": [*_stated("Mozilla Public License 2.0"), "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    **{
        f"CC-{code}-4.0": [f"Licensed under CC {code} 4.0.", f"licensed under a Creative Commons {name} 4.0 International License"]
        for code, name in CREATIVE_COMMONS.items()
    },
    "CC0-1.0": ["Licensed under CC0 1.0.", "CC0 1.0 Universal Public Domain Dedication", "has waived all copyright and related or neighboring rights"],
    "LicenseRef-All-Rights-Reserved": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ],
}


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingle_at(words: Column, place: Column, width: Column) -> Column:
    """Hash of the shingle of `width` words that starts at a place of an array of words."""
    return F.xxhash64(F.slice(words, place + 1, width))


def places(words: Column, width: Column) -> Column:
    """Places at which a shingle of `width` words starts; none in fewer words."""
    last = F.size(words) - width
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def with_words(text: Column, use) -> Column:
    """Apply `use` to the words of a text, which are split once."""
    return F.transform(F.array(words_of(text)), use)[0]


def minima(hashes: Column) -> Column:
    """MinHash values of an array of shingle hashes, one per band."""
    return F.array(*[F.array_min(F.transform(hashes, _seeded(band))) for band in range(BANDS)])


def _seeded(band: int):
    return lambda value: F.xxhash64(value, F.lit(band))


def template_table(spark: SparkSession, templates: dict[str, list[str]]) -> DataFrame:
    """One row per template text with its distinct shingles, their width, its window size and its MinHash values.

    A text of fewer words than a shingle is one shingle of its own width.
    """
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice")) for name, texts in templates.items() for text in texts]
    texts = spark.range(1).select(F.inline(F.array(*rows))).select("license", words_of(F.col("notice")).alias("words"))
    sized = texts.where(F.size("words") > 0).withColumn("width", F.least(F.size("words"), F.lit(SHINGLE)))
    words, width = F.col("words"), F.col("width")
    found = sized.withColumn("shingles", F.array_distinct(F.transform(places(words, width), lambda p: shingle_at(words, p, width))))
    # The template's number of shingles, rounded up to a power of two.
    scale = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int")
    return saved(found.select("license", F.size("words").alias("length"), "width", "shingles", scale.alias("scale"), minima(F.col("shingles")).alias("minima")), "license-templates")


def license_matches(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """License notices in whole texts: doc_id, license, `containment` and the `word` where the best match's window starts.

    One row per document and license, for the window that holds most of a
    template's shingles, at least the given part.  A match that lies mostly where
    another license has more of its words is left out.  Null texts match nothing.
    """
    known = template_table(docs.sparkSession, templates)
    widths = known.groupBy("width").agg(F.array_distinct(F.flatten(F.collect_list("shingles"))), F.collect_set("scale")).collect()

    def marked(words: Column) -> Column:
        hits = [F.filter(places(words, F.lit(width)), _held(words, width, shingles)).alias(f"hits_{width}") for width, shingles, _ in widths]
        return F.struct(words.alias("words"), *hits)

    hits = [f"found.hits_{width}" for width, _, _ in widths]
    held = docs.select("doc_id", with_words(F.col("text"), marked).alias("found")).where(F.greatest(F.lit(0), F.lit(0), *map(F.size, hits)) > 0)
    held = saved(held.select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.words", *hits), "license-hits")

    # Windows of twice the scale start every scale shingles, so any run of that many shingles lies in one of them.
    windows = F.flatten(
        F.array(
            *[
                F.transform(F.array_distinct(F.flatten(F.transform(f"hits_{width}", _around(scale)))), _window(width, scale))
                for width, _, scales in widths
                for scale in sorted(scales)
            ]
        )
    )
    spans = held.select("row", "doc_id", "words", F.inline(windows))
    inside = F.sequence(F.col("from"), F.least(F.col("from") + 2 * F.col("scale"), F.size("words") - F.col("width") + 1) - 1)
    window = F.transform(inside, lambda p: shingle_at(F.col("words"), p, F.col("width")))
    hashed = saved(spans.select("row", "doc_id", "width", "scale", "from", window.alias("window")), "license-windows")
    bands = hashed.select("*", F.posexplode(minima(F.col("window"))).alias("band", "value"))
    keys = known.select("license", "length", "width", "scale", "shingles", F.posexplode("minima").alias("band", "value"))
    common = F.size(F.array_intersect("window", "shingles")) / F.size("shingles")
    verified = bands.join(keys, ["width", "scale", "band", "value"]).withColumn("containment", common)
    best = F.max_by(F.col("from"), F.struct("containment", -F.col("from")))
    return (
        prevailing(verified.where(F.col("containment") >= containment))
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), best.alias("word"))
    )


def prevailing(matches: DataFrame) -> DataFrame:
    """Matches without those that lie mostly inside a match of another license with more of its words there."""
    places = F.sequence(F.lit(0), F.size("window") - 1)
    starts = F.filter(places, lambda i: F.array_contains("shingles", F.get("window", i)))
    run = F.col("length") - F.col("width") + 1
    # Where in its window the notice is: the run of the template's length with most of its shingles.
    held = F.transform(starts, lambda i: F.struct(F.size(F.array_intersect(F.slice("window", i + 1, run), "shingles")).alias("n"), (-i).alias("back")))
    placed = matches.dropDuplicates(["row", "license", "length", "shingles", "from", "scale"]).withColumn("run", F.array_max(held))
    start = F.col("from") - F.col("run.back")
    match = F.struct(
        (F.col("run.n") + F.col("width") - 1).alias("covered"), "containment", "license", start.alias("start"), (start + F.col("length")).alias("end"), "from"
    )
    # Matches that overlap, directly or by others, form a cluster; only these compete.
    order = Window.partitionBy("row").orderBy("match.start", "match.end")
    reached = F.max("match.end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ordered = placed.select("row", "doc_id", match.alias("match")).withColumn("first", F.coalesce(F.col("match.start") >= reached, F.lit(True)))
    clusters = ordered.withColumn("cluster", F.sum(F.col("first").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = clusters.groupBy("row", "doc_id", "cluster").agg(F.sort_array(F.collect_set("match"), asc=False).alias("ranked"))

    def beaten(match: Column):
        shared = lambda other: F.least(other["end"], match["end"]) - F.greatest(other["start"], match["start"])
        return lambda other: (other["license"] != match["license"]) & (2 * shared(other) > match["end"] - match["start"])

    kept = F.aggregate("ranked", F.slice("ranked", 1, 0), lambda kept, match: F.when(F.exists(kept, beaten(match)), kept).otherwise(F.concat(kept, F.array(match))))
    return ranked.select("doc_id", F.inline(kept))


def _held(words: Column, width: int, shingles: list[int]):
    """Whether one of the shingles starts at a place."""
    return lambda place: shingle_at(words, place, F.lit(width)).isin(shingles)


def _around(scale: int):
    """Starts of the windows that hold a shingle's place."""
    return lambda place: F.filter(
        F.array(F.floor(place / scale).cast("int") * scale, F.floor(place / scale).cast("int") * scale - scale), lambda start: start >= 0
    )


def _window(width: int, scale: int):
    return lambda start: F.struct(F.lit(width).alias("width"), F.lit(scale).alias("scale"), start.alias("from"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_matches(read_table(spark, data_dir, "documents").select("doc_id", "text"))
