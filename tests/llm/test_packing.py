"""Packing: every id in exactly one piece, full sequences, ids of the tokenizers library."""

import os
import random
import zlib
from collections import Counter
from itertools import product

from tokenizers import Tokenizer

from telemetra.llm import packing
from telemetra.llm.pieces import read_ranks, vocabulary_path


def test_closest_fill_against_all_choices():
    rng = random.Random(1)
    for _ in range(300):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(4)}
        room = rng.randrange(0, 60)
        taken = packing.closest_fill(counts, sorted(counts, reverse=True), room)
        assert all(n <= counts[k] for k, n in taken.items())
        sums = (sum(k * n for k, n in zip(counts, ns)) for ns in product(*(range(c + 1) for c in counts.values())))
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= room)


def test_packer_places_every_token_once():
    rng = random.Random(2)
    for n in (0, 1, 5, 400):
        packer, sizes = packing.Packer(7, 64), [rng.choice([rng.randrange(1, 200), 40, 64]) for _ in range(n)]
        for i, size in enumerate(sizes):
            packer.add(i, size)
            if i % 150 == 149:
                packer.pack()
        packer.pack()
        packer.finish()
        tokens = Counter((d, start + k) for d, start, length, *_ in packer.pieces for k in range(length))
        assert tokens == Counter((i, k) for i, size in enumerate(sizes) for k in range(size))
        places = Counter((s, offset + k) for _, _, length, s, offset in packer.pieces for k in range(length))
        assert set(places.values()) <= {1}
        filled = Counter(s for s, _ in places)
        assert all((s, k) in places for s, size in filled.items() for k in range(size))
        assert all(size == 64 or size & (size - 1) == 0 for size in filled.values())


def test_few_documents_are_cut():
    """A window cuts one piece at most, also where many have one length and nothing fits beside them."""
    rng = random.Random(3)
    for sizes in ([700] * 500, [rng.randrange(1, 1025) for _ in range(500)], [1024] * 5 + [600] * 300 + [3] * 50):
        packer = packing.Packer(0)
        for i, size in enumerate(sizes):
            packer.add(i, size)
        packer.pack()
        windows = packer.next
        assert sum(sizes) - 1024 * windows == sum(k * len(v) for k, v in packer.waiting.items()) < 1024
        packer.finish()
        cuts = Counter(p[0] for p in packer.pieces if p[3] < windows)
        assert len([p for p in packer.pieces if p[3] < windows]) - len(cuts) <= windows


def test_ids_equal_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    texts = ["", None, "it's  two\n\n blanks\t.", "plain words here\nand there", "é日本 <|endoftext|> ²½", "long run " * 2000, "long run " * 2000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").coalesce(2)
    ranks = read_ranks(vocabulary_path(packing.VOCABULARY))
    pieces = packing.pack_documents(docs, ranks, block_tokens=500).collect()
    joined = {i: b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == i) for i in range(len(texts))}
    for i, text in enumerate(texts):
        assert list(memoryview(joined[i]).cast("I")) == library.encode(text or "", add_special_tokens=False).ids + [0]
    table = packing.packed_table(docs).collect()
    assert all(p.length <= packing.WINDOW for p in table)
    assert next(p.ids_crc32 for p in table if p.doc_id == 0) == zlib.crc32(bytes(4))
    assert packing.packed_table(docs.limit(0)).count() == 0
