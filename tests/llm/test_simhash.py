"""Fingerprints against a plain loop; groups against all pairs."""

import random

import xxhash

from telemetra.llm import simhash


def plain(text, shingle=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(n)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)
    return bits - (1 << 64) if bits >> 63 else bits


def plain_groups(prints):
    """Smallest id reachable, over all pairs."""
    root = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, x in prints:
            for j, y in prints:
                if ((x ^ y) & (1 << 64) - 1).bit_count() <= 2 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_fingerprints():
    for text in ["", " \n", "One", "one two", "A b\tC d\neÉ f", "x y z " * 50, "  a\x1cb c d"]:
        assert simhash.simhash(text.encode()) == plain(text)


def test_groups_of_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 5)  # so that both ways are taken
    rng = random.Random(3)
    values = {0}
    for base in [rng.getrandbits(64) for _ in range(25)] + [0]:
        for _ in range(rng.choice([1, 2, 12])):
            values.add(base)
            for _ in range(rng.choice([1, 1, 2, 3])):
                base ^= 1 << rng.randrange(64)
    ids = rng.sample(range(1000), len(values))
    prints = [(i, v - (1 << 64) if v >> 63 else v) for i, v in zip(ids, values)]
    want = plain_groups(prints)
    for segments in (None, *simhash.RINGS):
        links = simhash.close_pairs(spark.createDataFrame(prints, "id long, bits long"), segments)
        found = {r.node: r.root for r in simhash.components(links).collect()}
        assert {i: found.get(i, i) for i, _ in prints} == want


def test_rings():
    """Any two differing bits leave an equal chain somewhere, of the stated width."""
    for segments, bits in simhash.RINGS.items():
        borders, equal = [64 * i // segments for i in range(segments)], (segments + 1) // 2 - 1
        chains = [(first, (borders[(i + equal) % segments] - first) % 64) for i, first in enumerate(borders)]
        assert min(width for _, width in chains) == bits
        for x in range(64):
            for y in range(64):
                assert any((x - first) % 64 >= width and (y - first) % 64 >= width for first, width in chains)
    assert [simhash.ring_size(n) for n in (0, 10**6, 10**7, 10**9, 10**12)] == [3, 3, 8, 16, 32]


def test_documents(spark):
    base = "the quick brown fox jumps over the lazy dog near the river bank today " * 8
    texts = [base, None, "", base.upper(), base + "x", "quite another text", "quite another text"]
    docs = spark.createDataFrame([(i + 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, bits int")
    root = plain_groups([(i + 3, plain(t)) for i, t in enumerate(texts)])
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == root
    kept = simhash.first_of_each_group(docs.union(docs)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(root.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_rows_with_shared_or_missing_ids(spark):
    texts = ["a note on rivers and their banks in spring", "how to repair an old wooden chair at home", "seven songs for a long winter evening", "the price of bread in small mountain towns"]
    rows = [(5, texts[0], 1), (5, texts[1], 2), (4, texts[1], 3), (None, texts[2], 4), (None, texts[2], 5), (None, texts[0], 6), (5, texts[3], 7), (9, texts[3], 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.n for r in kept.collect()) in ([1, 3, 4, 7], [1, 3, 5, 7])
