"""Finding license notices in documents with built-in functions alone.

Every document is cut into overlapping windows of words. A window's MinHash
bands retrieve the license templates that share one, and a match counts if the
window holds enough of the template's five-word shingles. SPDX lines name their licenses themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINED = 0.8
#: Bands of one hash each. A window of twice the template's length that has 0.8 of its shingles misses all 16 with a probability of about 0.0007.
BANDS = 16
#: The scan looks for all shingles of the templates in one expression; more templates take several scans.
TEMPLATES_AT_ONCE = 200

#: Notices that name a license, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "LicenseRef-all-rights-reserved": "All rights reserved",
}
#: Titles or passages that only the full text of a license has.
TEXTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "AGPL-3.0": "GNU Affero General Public License Version 3",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International Public License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
_SPDX_TAG = r"(?i)spdx-license-identifier:"
_SPDX_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"


def notice_templates(spark) -> DataFrame:
    """The notices and license texts as templates: ``license`` and ``text``."""
    return spark.createDataFrame([*NOTICES.items(), *TEXTS.items()], "license string, text string")


def _words(text: Column) -> Column:
    return F.split(F.lower(text), "[^a-z0-9]+")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(words[i + k] for k in range(size))))
    return F.when(F.size(words) >= size, hashes)


def _once(value: Column) -> Column:
    """The value, computed once for each row: Spark would copy the expression to every place that uses it."""
    return F.explode(F.array(value))


def _bands(shingles: Column) -> Column:
    """The smallest value of each of the hash functions."""

    def smallest(k: int) -> Column:
        return F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(k))))

    return F.array(*map(smallest, range(BANDS)))


def scan_licenses(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """The licenses that each document names, as ``doc_id``, ``license``, ``containment`` and ``first_word``.

    A template (``license``, ``text``) matches where a window of twice its length
    holds at least 0.8 of its shingles; the best window counts, the first if there are several. Words are
    runs of a-z and 0-9 in lower case. A template of under five words is one shingle. Templates without words and null texts match
    nothing. The licenses of SPDX lines are found whether or not they have a template. Rows with one ``doc_id`` count as one document.
    """
    trimmed = F.regexp_replace(F.lower("text"), "^[^a-z0-9]+|[^a-z0-9]+$", "")
    known = templates.where(trimmed != "").select("license", _words(trimmed).alias("words"))
    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    matched = _tagged(documents)
    for words, n in known.groupBy(size).count().collect():
        sized = known.where(size == words).select("license", F.array_distinct(_shingles(F.col("words"), words)).alias("known"))
        blocks = -(-n // TEMPLATES_AT_ONCE)
        for b in range(blocks):
            matched = matched.unionByName(_scan(documents, sized.where(F.pmod(F.xxhash64("license", "known"), F.lit(blocks)) == b), words))
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("before")))
    return matched.groupBy("doc_id", "license").agg(best.alias("best")).select(
        "doc_id", "license", "best.containment", (-F.col("best.before")).alias("first_word"))


def _tagged(documents: DataFrame) -> DataFrame:
    """The licenses in SPDX lines, also several joined by AND or OR. Exceptions after WITH are left out."""
    parts = documents.where(F.col("text").rlike(_SPDX_TAG)).select("doc_id", F.split("text", _SPDX_TAG).alias("parts"))
    tags = parts.select("doc_id", "parts", F.posexplode("parts").alias("at", "rest")).where("at > 0")
    listed = F.regexp_extract("rest", rf"^[ \t(]*{_SPDX_ID}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_SPDX_ID})*", 0)
    names = F.regexp_extract_all(F.regexp_replace(listed, rf"\bWITH[ \t(]+{_SPDX_ID}", ""), F.lit(f"({_SPDX_ID})"))
    before = F.array_join(F.slice("parts", F.lit(1), F.col("at")), " spdx license identifier ")
    first = F.size(_words(F.concat(before, F.lit("x")))) - 1
    found = tags.select("doc_id", F.explode(names).alias("license"), F.lit(1.0).alias("containment"), first.alias("first_word"))
    return found.where("license not in ('AND', 'OR')")


def _scan(documents: DataFrame, known: DataFrame, size: int) -> DataFrame:
    rows = known.collect()
    wanted = sorted({h for r in rows for h in r.known})
    lengths = sorted({len(r.known) for r in rows})
    shingled = documents.select("doc_id", _once(_words(F.col("text"))).alias("words")).select("doc_id", _once(_shingles(F.col("words"), size)).alias("shingles"))
    # a window can only share a band with a template if it has one of its shingles
    likely = shingled.where(F.arrays_overlap("shingles", F.array(*map(F.lit, wanted)).cast("array<bigint>")))
    sized = likely.withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
    windows = sized.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("shingles"), F.col("length")))).select(
        "doc_id", "length", "start", F.slice("shingles", F.col("start"), 2 * F.col("length")).alias("window"))
    banded = windows.where(F.arrays_overlap("window", F.array(*map(F.lit, wanted)).cast("array<bigint>"))).select(
        "*", F.posexplode(_bands(F.col("window"))).alias("band", "value"))
    targets = known.select("license", "known", F.size("known").alias("length"), F.posexplode(_bands(F.col("known"))).alias("band", "value"))
    pairs = banded.join(F.broadcast(targets), ["length", "band", "value"])
    held = F.size(F.array_intersect("window", "known")) / F.col("length")
    first = F.col("start") - 1 + F.array_min(F.transform(F.array_intersect("window", "known"), lambda h: F.array_position("window", h))).cast("int") - 1
    return pairs.select("doc_id", "license", held.alias("containment"), first.alias("first_word")).where(F.col("containment") >= CONTAINED)
