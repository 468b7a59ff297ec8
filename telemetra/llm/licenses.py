"""Licence notices in documents, found by MinHash bands over short text windows.

Windows of six words overlap by five.  Each holds two five-word shingles, and a
band is the smaller of their hashes under the band's own permutation.  A notice
of a single shingle lies in two windows; a band misses it only if both
neighbours hash lower, with probability 1/3.  Six bands retrieve it with a
probability of over 99.8 %, and longer notices with more.  A template of fewer
than five words is a single shingle of its own length; every run of that many
words is looked up for it.  Retrieved templates are then compared shingle by
shingle.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.quality import once
from telemetra.session import read_table

SHINGLE = 5
LEAST_CONTAINED = 0.8

#: One permutation of 64-bit hashes per band: exclusive or with a constant.
BANDS = tuple((0x9E3779B97F4A7C15 * (k + 1)) % (1 << 64) - (1 << 63) for k in range(6))

#: Templates have this many shingles in all at most, as every task holds them.
MOST_SHINGLES = 100_000

#: Wording that grants, names or withholds a licence.
TEMPLATES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
}


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _shingles(words: Column, of, size: int | Column = SHINGLE) -> Column:
    """``of`` each run of ``size`` words, in order; empty for shorter texts."""
    n = F.size(words) - size + 1
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: of(F.slice(words, i, size)))).otherwise(F.array())


def _band_keys(hashes: Column) -> Column:
    """The bands' minima over every window; a text's single shingle is a window by itself."""

    def minima(own: Column) -> Column:
        after = F.when(F.size(own) > 1, F.slice(own, 2, F.greatest(F.size(own) - 1, F.lit(1)))).otherwise(own)
        least = lambda mask, following: F.zip_with(
            own, following, lambda a, b: F.least(a.bitwiseXOR(F.lit(mask)), F.coalesce(b, a).bitwiseXOR(F.lit(mask)))
        )
        return once(after, lambda following: F.concat(*(least(mask, following) for mask in BANDS)))

    return once(hashes, minima)


def _template_column(spark: SparkSession, templates: dict[str, str]) -> tuple[Column, list[int]]:
    """All templates as one constant, and the lengths of their shingles.

    Each has its name, shingles, their length in words, and every hash that may
    be a band's minimum; a shorter shingle's hash stands for itself.
    """
    rows = spark.createDataFrame(list(templates.items()), "name string, text string").select("name", _words(F.col("text")).alias("w"))
    rows = rows.withColumn("size", F.least(F.size("w"), F.lit(SHINGLE)))
    hashes = _shingles(F.col("w"), F.xxhash64, F.col("size"))
    permuted = lambda mask: F.transform(hashes, lambda h: h.bitwiseXOR(F.lit(mask)))
    keys = F.when(F.col("size") < SHINGLE, hashes).otherwise(F.concat(*map(permuted, BANDS)))
    shingles = F.array_distinct(_shingles(F.col("w"), lambda s: F.array_join(s, " "), F.col("size")))
    found = rows.select("name", "size", shingles.alias("shingles"), keys.alias("keys")).collect()
    empty = [r["name"] for r in found if not r["size"]]
    if empty or sum(len(r["shingles"]) for r in found) > MOST_SHINGLES:
        raise ValueError(f"templates need a word each ({empty}) and at most {MOST_SHINGLES} shingles in all")
    known = F.from_json(F.lit(json.dumps([r.asDict() for r in found])), "array<struct<name string, size int, shingles array<string>, keys array<bigint>>>")
    return known, sorted({r["size"] for r in found})


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """(``doc_id``, ``license``, ``contained``, ``first_word``) for each template found in a document.

    ``contained`` is the share of the template's distinct shingles that the
    text has, at least 0.8; ``first_word`` is where the first of them starts,
    counted from 0 over runs of ASCII letters and digits.  Letter case and
    punctuation don't matter.  Null texts have no notices.  Rows with the same
    ``doc_id`` are searched one by one.  Nothing is shuffled.
    """
    known, sizes = _template_column(docs.sparkSession, TEMPLATES if templates is None else templates)
    every_key = F.flatten(F.transform(known, lambda t: t["keys"]))
    short = [size for size in sizes if size < SHINGLE]
    keys = once(_words(F.col("text")), lambda w: F.concat(_band_keys(_shingles(w, F.xxhash64)), *(_shingles(w, F.xxhash64, size) for size in short)))
    # The filter stays above the generator, so the hits of a text are found once.
    found = F.inline(F.array(F.struct(F.array_intersect(keys, every_key).alias("hits"))))
    hits = docs.select("doc_id", "text").where("text IS NOT NULL").select("doc_id", "text", found).where(F.size("hits") > 0)
    own = once(_words(F.col("text")), lambda w: F.create_map(*(x for size in sizes for x in (F.lit(size), _shingles(w, lambda s: F.array_join(s, " "), size)))))
    retrieved = hits.select("doc_id", own.alias("by_size"), F.filter(known, lambda t: F.arrays_overlap(t["keys"], F.col("hits"))).alias("templates"))
    pairs = retrieved.select("doc_id", "by_size", F.explode("templates").alias("t")).withColumn("own", F.col("by_size")[F.col("t.size")])
    shared = pairs.withColumn("shared", F.array_intersect("t.shingles", "own"))
    contained = F.size("shared") / F.size("t.shingles")
    first = F.array_min(F.transform("shared", lambda s: F.array_position("own", s))) - 1
    return shared.where(contained >= LEAST_CONTAINED).select("doc_id", F.col("t.name").alias("license"), contained.alias("contained"), first.alias("first_word"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in every document."""
    return find_licenses(read_table(spark, data_dir, "documents"))
