"""Notices against a plain search of every shingle."""

import random
import re

import pytest

from telemetra.llm import licenses


def shingles(text, size=5):
    words = re.findall("[a-z0-9]+", (text or "").lower())
    return [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]


def test_against_plain_search(spark):
    rng = random.Random(2)
    filler = lambda n: " ".join(f"w{rng.randrange(999)}" for _ in range(n))
    texts = [None, "", "released under the", "Released under the MIT License.", "x" * 5000 + " é " * 20_000]
    for notice in licenses.TEMPLATES.values():
        words = notice.split()
        for k in range(12):
            own = list(words)
            if k % 3 == 1:
                own[rng.randrange(len(own))] = "other"
            if k % 3 == 2:
                own = own[: len(own) // 2]
            texts.append(f"{filler(rng.randrange(60))}\n{' '.join(own).upper() if k % 2 else ' '.join(own)}\n{filler(rng.randrange(60))}")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, keys string")
    want = set()
    for i, text in enumerate(texts):
        for name, notice in licenses.TEMPLATES.items():
            size = min(5, len(shingles(notice, 1)))
            known, own = set(shingles(notice, size)), shingles(text, size)
            if len(known & set(own)) >= 0.8 * len(known):
                want.add((i, name, min(own.index(s) for s in known & set(own))))
    found = licenses.find_licenses(docs).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in found} == want
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_short_notices(spark):
    texts = ["All rights reserved.", "(c) 2020 A. Writer\nALL RIGHTS RESERVED", "all rights are reserved", "rights reserved", "Free to use, all rights reserved", "free"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = lambda *templates: {(r.doc_id, r.license, r.contained, r.first_word) for r in licenses.find_licenses(docs, *templates).collect()}
    assert found() == {(0, "All rights reserved", 1, 0), (1, "All rights reserved", 1, 4), (4, "All rights reserved", 1, 3)}
    assert found({"three": "free to use", "one": "Free!"}) == {(4, "three", 1, 0), (4, "one", 1, 0), (5, "one", 1, 0)}


def test_template_without_words(spark):
    with pytest.raises(ValueError):
        licenses.find_licenses(spark.createDataFrame([(1, "a")], "doc_id long, text string"), {"empty": "..."})
