"""Shard sizes, slots, and how many groups of copies are cut."""

import zlib
from collections import defaultdict

import pytest

from telemetra.llm import sharding


def groups(rows):
    found = defaultdict(lambda: defaultdict(int))
    for r in rows:
        found[r.text_crc32][r.shard] += 1
    return found


def check_law(rows, shards=8):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[b]) for b in range(shards)]
    assert max(sizes) - min(sizes) <= 1


def test_copies_stay_together(spark):
    # A third of the rows are one text; then pairs, groups of seven, and single texts.
    texts = ["hot"] * 300 + [f"pair {i // 2}" for i in range(120)] + [f"seven {i // 7}" for i in range(140)] + [f"one {i}" for i in range(340)]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.shard_documents(docs).collect()
    check_law(rows)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == [(i, len(t) + 1, zlib.crc32(t.encode())) for i, t in enumerate(texts)]
    split = {crc: by for crc, by in groups(rows).items() if len(by) > 1}
    assert len(split.pop(zlib.crc32(b"hot"))) <= 4
    assert len(split) <= 4


@pytest.mark.parametrize("texts", [[], ["a"], [None, "", None], ["same"] * 21, [f"t{i // 2}" for i in range(200)]])
def test_odd_tables(spark, texts):
    docs = spark.createDataFrame([(None if i % 5 == 4 else i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = sharding.shard_documents(docs).collect()
    assert len(rows) == len(texts)
    check_law(rows)


def test_quotas():
    assert sharding.quotas({(0, 1): 10, (1, 0): 10}, [50, 50], [50, 50]) == [10, 10]
    assert sharding.quotas({(0, 1): 10}, [50, 45], [50, 50]) == [0, 5]
