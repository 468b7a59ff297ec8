"""Fragments, whole texts and corpus-wide counts against the libraries' tokens of whole texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from telemetra.llm import alignment
from telemetra.llm.pieces import read_ranks, vocabulary_path

TEXTS = [
    None, "", " ", "a", "it's  two\n\n blanks\t.", "plain words here\nand there", "é日本 <|endoftext|> <s> ²½ 🙂🙂", "a▁b stands for a blank", "\n x \n", "\nx",
    "x\r\ny 　z\xa0w\x1c v", "tab\tand\x85next  line ", "the the the of the", "don't 'tis 1234,567.89 e.g. http://a.b/c?d=e&f", "Ω" * 50, "abcdefgh" * 40,
]


@pytest.fixture(scope="module")
def model():
    with open(vocabulary_path(alignment.PIECE_VOCABULARY), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def aligner(model):
    return alignment.Aligner(read_ranks(vocabulary_path(alignment.BYTE_VOCABULARY)), model)


def plain(texts, model):
    """Per text: (groups as text, links)."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    sizes = {i: len(t) for t, i in library.get_vocab().items()}  # one character of an entry stands for one byte
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in texts:
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        spelled = [bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, pieces.id_to_piece(i)) for i in b)]
        if not text or b"".join(spelled) != (" " + text).encode():
            yield "", []
            continue
        spans = []
        for ids, lengths in ((a, [sizes[i] for i in a]), (b, map(len, spelled))):
            at, own = 0, []
            for i, n in zip(ids, lengths):
                own.append((i, at, at + n))
                at += n
            spans.append(own)
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        part = lambda own, low, high: ",".join(str(i) for i, _, e in own if low < e <= high)
        groups = ";".join(f"{part(spans[0], low, high)}|{part(spans[1], low, high)}" for low, high in zip([0, *ends], ends))
        yield groups, [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]


def test_fragments_in_any_order(aligner, model):
    """Ranges of any size, composed in any order, give the groups of the whole text."""
    rng = random.Random(6)
    for text, (groups, links) in zip(TEXTS, plain(TEXTS, model)):
        for size in (1, 3, 7, 40, 1000) if text else ():
            parts = [aligner.of_range(part, *span) for *span, part in alignment.ranges(" " + text, size)]
            while len(parts) > 1:
                i = rng.randrange(len(parts) - 1)
                parts[i : i + 2] = [alignment.compose(*parts[i : i + 2])]
            whole = parts[0]
            assert whole.readable == bool(groups)
            if groups:
                assert (whole.head, whole.tail) == (([], []), ([], []))
                assert whole.groups == groups and len(whole.links) == 8 * len(links)
                assert whole.counts[0] + whole.counts[1] - whole.counts[2] == len(links)


def test_documents(spark, model):
    rng = random.Random(7)
    words = [w for t in TEXTS if t for w in t.split(" ")] + ["the", "of", "naïve"] * 9
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(60)] + ["the naïve reader\n" * 300]
    docs = spark.createDataFrame([(i if i % 9 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    found = list(plain(texts, model))
    count = Counter(link for _, links in found for link in links)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    want = Counter()
    for i, (groups, links) in enumerate(found):
        sides = [g.split("|") for g in groups.split(";")] if groups else []
        n_a, n_b = (sum(len(g[k].split(",")) for g in sides) for k in (0, 1))
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        want[i if i % 9 else None, n_a, n_b, len(sides), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), digest] += 1
    ranks = read_ranks(vocabulary_path(alignment.BYTE_VOCABULARY))
    for settings in ({}, {"range_bytes": 50, "block_words": 40}):
        assert Counter(map(tuple, alignment.align(docs, ranks, model, **settings).collect())) == want
    assert alignment.align(docs.limit(0), ranks, model).count() == 0


def test_blocks_are_stored_as_short_rows(aligner):
    """A file writer buffers a hundred rows before it counts their bytes, so no row may hold a whole block."""
    block = alignment.Block(aligner)
    for i in range(50):
        block.add_text(i, " ".join(f"w{(i * 7 + k) % 5000}" for k in range(2000)))
    rows = block.take(3, pa.int64()).to_pylist()
    assert max(len(v) for row in rows for v in row.values() if isinstance(v, (bytes, list))) <= 4 * alignment.ROW_VALUES
    assert sum(len(row["words"]) for row in rows) == 4 * 50 * 2000
    assert [i for row in rows for i in row["docs"]] == list(range(50))
