"""Aligning the tokens of two tokenizers over the same text.

Where tokens of both end at the same byte, the text falls into groups: each
holds the fewest tokens of one tokenizer that cover the same bytes as tokens of
the other.  A byte range of a document yields a fragment: an open beginning up
to its first common end, closed groups, and an open rest.  Composing fragments
is associative, so the ranges of a very long document are aligned in different
tasks and put together as a tree.

Two tokens are linked if their byte ranges overlap.  How often a pair of ids is
linked in the whole corpus tells which ids stand for each other.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from array import array
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.pieces import PATTERN, read_ranks, vocabulary_path
from telemetra.session import cut, read_table

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"

#: Bytes of a very long document that are aligned together, and fragments that one task composes.
RANGE = 1 << 16
FRAGMENTS = 16

#: Words whose alignment a task remembers, and words of a block of documents; both bound memory only.
KEEP_WORDS = 200_000
BLOCK_WORDS = 1_000_000

#: Values of its longest column that a stored row of a block holds, and bytes that are buffered to write or read rows.
#: Parquet counts bytes only every hundred rows, so rows must be short for that.
ROW_VALUES = 1 << 14
ROW_GROUP_BYTES = 16 << 20

#: A word with the blank or line end before it.  Both tokenizers always start a token at a single blank or line
#: end between visible characters; where white space is irregular, a part reaches up to the next such place.
WORDS = re.compile(r"[ \n]\S++(?=[ \n]\S|\Z)|.+?(?<=\S)(?=[ \n]\S)|.+", re.DOTALL)

#: Tokens of both tokenizers, each as (id, byte at which it ends).
Tokens = tuple[list[tuple[int, int]], list[tuple[int, int]]]


class Fragment(NamedTuple):
    """What a byte range says about the groups of its document.  A token belongs to the range in which it ends."""

    head: Tokens = ([], [])  # up to the first common end, if the range has one; else all tokens
    closed: bool = False  # whether the range has a common end, or begins at one
    groups: str = ""
    links: bytes = b""  # codes of the links in closed groups
    counts: tuple[int, int, int] = (0, 0, 0)  # tokens of either tokenizer in closed groups, and those groups
    tail: Tokens = ([], [])
    readable: bool = True  # whether the tokens' bytes are those of the text


#: The place where a document begins, or any other common end.
START = Fragment(closed=True)


def close(a: list[int], a_ends: list[int], b: list[int], b_ends: list[int]) -> tuple[str, bytes, int]:
    """Groups as text, links and the number of groups, for tokens that begin and end together.

    A link is 64 bits wide: the first tokenizer's id, then the other's.
    """
    links, groups = array("q"), []
    steps_a, steps_b = zip(a, a_ends), zip(b, b_ends)
    i, a_end = next(steps_a, (0, 0))
    j, b_end = next(steps_b, (0, 0))
    left, right = str(i), str(j)
    while a_end:
        links.append(i << 32 | j)
        if a_end < b_end:
            i, a_end = next(steps_a)
            left += f",{i}"
        elif b_end < a_end:
            j, b_end = next(steps_b)
            right += f",{j}"
        else:
            groups.append(f"{left}|{right}")
            i, a_end = next(steps_a, (0, 0))
            j, b_end = next(steps_b, (0, 0))
            left, right = str(i), str(j)
    return ";".join(groups), links.tobytes(), len(groups)


def _closed(tokens: Tokens) -> tuple[str, bytes, tuple[int, int, int]]:
    a, b = tokens
    groups, links, n = close([i for i, _ in a], [e for _, e in a], [i for i, _ in b], [e for _, e in b])
    return groups, links, (len(a), len(b), n)


def fragment(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> Fragment:
    """Of all tokens that end in one byte range."""
    common = {end for _, end in a} & {end for _, end in b}
    if not common:
        return Fragment((a, b))
    first, last = min(common), max(common)
    part = lambda low, high: tuple([t for t in own if low < t[1] <= high] for own in (a, b))
    return Fragment(part(-1, first), True, *_closed(part(first, last)), part(last, float("inf")))


def compose(f: Fragment, g: Fragment) -> Fragment:
    """The fragment of both ranges, of which ``g`` follows ``f``."""
    joined = lambda x, y: (x[0] + y[0], x[1] + y[1])
    readable = f.readable and g.readable
    if not g.closed:
        part = "tail" if f.closed else "head"
        return f._replace(**{part: joined(getattr(f, part), g.head)}, readable=readable)
    if not f.closed:
        return g._replace(head=joined(f.head, g.head), readable=readable)
    groups, links, counts = _closed(joined(f.tail, g.head))
    return Fragment(
        f.head, True, ";".join(filter(None, (f.groups, groups, g.groups))), f.links + links + g.links,
        tuple(map(sum, zip(f.counts, counts, g.counts))), g.tail, readable,
    )


def compose_all(fragments: list[Fragment]) -> Fragment:
    """Neighbours first, so that nothing long is copied more often than a tree is high."""
    while len(fragments) > 1:
        fragments = [reduce(compose, fragments[i : i + 2]) for i in range(0, len(fragments), 2)]
    return fragments[0]


class Aligner:
    """Aligns a byte-level BPE with a vocabulary of pieces that puts a blank before each text."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.library = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        texts = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes = [bytes([int(t[3:-1], 16)]) if self.pieces.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)]
        if any(re.search(r"[^▁]▁|\n", t) for t in texts):
            raise ValueError("this vocabulary has pieces that reach over the start of a word")

    def tokens(self, words: list[str]) -> Iterator[tuple[list[int], list[int], list[int], list[int], bool]]:
        """Per word: ids and byte ends of its tokens, of the first tokenizer and then of the second; and whether it is readable."""
        pieces = self.pieces.encode([w[w[0] == " " :] for w in words], num_threads=1)
        for word, b in zip(words, pieces):
            a = self.library.encode_ordinary(word)
            b = b if word[0] == " " else b[1:]  # without the blank that was put before it
            spelled = [self.bytes[i] for i in b]
            yield a, list(accumulate(map(self.sizes.__getitem__, a))), b, list(accumulate(map(len, spelled))), b"".join(spelled) == word.encode()

    def whole_words(self, words: list[str]) -> Iterator[tuple[str, bytes, tuple[int, int, int], bool]]:
        """Groups, links, counts and readability of each word."""
        for a, a_ends, b, b_ends, readable in self.tokens(words):
            groups, links, n = close(a, a_ends, b, b_ends) if readable else ("", b"", 0)
            yield groups, links, (len(a), len(b), n), readable

    def of_range(self, text: str, first: int, begin: int, end: int) -> Fragment:
        """Of the tokens that end after byte ``begin`` and up to ``end``; ``text`` holds their whole words, from byte ``first`` on."""
        found, at = [START if first == begin else Fragment()], first
        words = WORDS.findall(text)
        for word, (groups, links, counts, readable) in zip(words, self.whole_words(words)):
            after = at + len(word.encode())
            own = Fragment(closed=True, groups=groups, links=links, counts=counts, readable=readable)
            if readable and (at < begin or after > end):
                a, a_ends, b, b_ends, _ = next(self.tokens([word]))
                own = fragment(*([(i, at + e) for i, e in zip(ids, ends) if begin < at + e <= end] for ids, ends in ((a, a_ends), (b, b_ends))))
            found.append(own)
            at = after
        return compose_all(found)


def ranges(text: str, size: int = RANGE) -> Iterator[tuple[int, int, int, str]]:
    """(``first``, ``begin``, ``end``, text) of each byte range, with the words that lie in it, whole or in part.

    Borders lie ``size`` bytes apart, or farther where a single word is longer.
    """
    first = begin = at = 0
    end, words = size, []
    for word in WORDS.findall(text):
        after = at + len(word.encode())
        words.append(word)
        if after >= end:
            yield first, begin, end, "".join(words)
            first, words = (at, [word]) if after > end else (after, [])
            begin, end = end, (after // size + 1) * size
        at = after
    if words:
        yield first, begin, at, "".join(words)


class Block:
    """Aligned documents of one task, with the links of each distinct word kept once."""

    def __init__(self, aligner: Aligner):
        self.aligner, self.rows, self.n_words = aligner, [], 0
        self.known: dict[str, int] = {}  # places of words in the lists below
        self.groups: list[str] = []
        self.links: list[bytes] = []
        self.counts = array("q")  # three by word
        self.unreadable: set[int] = set()

    def forget(self, but: set[int]) -> None:
        """Forget all words but those at the given places."""
        stay = {word: i for word, i in self.known.items() if i in but and i not in self.unreadable}
        self.known = {word: k for k, word in enumerate(stay)}
        self.groups, self.links = ([own[i] for i in stay.values()] for own in (self.groups, self.links))
        self.counts = array("q", np.array(self.counts).reshape(-1, 3)[list(stay.values())].tobytes())
        self.unreadable = set()

    def _learn(self, groups: str, links: bytes, counts: tuple[int, int, int], readable: bool) -> int:
        if not readable:
            self.unreadable.add(len(self.groups))
        self.groups.append(groups)
        self.links.append(links)
        self.counts.extend(counts)
        return len(self.groups) - 1

    def add_text(self, doc_id: object, text: str | None) -> None:
        words = WORDS.findall(" " + text) if text else []
        found = list(map(self.known.get, words))
        if None in found:
            new = list({word: None for word, place in zip(words, found) if place is None})
            for word, own in zip(new, self.aligner.whole_words(new)):
                self.known[word] = self._learn(*own)
            found = list(map(self.known.get, words))
        self._add(doc_id, found)

    def add_fragment(self, doc_id: object, whole: Fragment) -> None:
        self._add(doc_id, [self._learn(whole.groups, whole.links, whole.counts, whole.readable)])

    def _add(self, doc_id: object, places: list[int]) -> None:
        if self.unreadable and not self.unreadable.isdisjoint(places):
            places = []
        digest = hashlib.sha256(";".join(map(self.groups.__getitem__, places)).encode()).hexdigest() if places else ""
        self.rows.append((doc_id, np.array(places, np.uint32), digest))
        self.n_words += len(places)

    def take(self, number: int, id_type: pa.DataType) -> pa.RecordBatch:
        """All documents added since the last, with each distinct link named once and how often it occurs.

        Every column is one long list, cut into as many pieces as there are rows.
        """
        sizes = np.array([len(places) for _, places, _ in self.rows], np.int64)
        words = np.concatenate([places for _, places, _ in self.rows] or [np.zeros(0, np.uint32)]).astype(np.int64)
        uses = np.bincount(words, minlength=len(self.groups))
        used = np.flatnonzero(uses)
        words, times = (np.cumsum(uses > 0) - 1)[words], uses[used]
        n_links = np.array([len(self.links[i]) // 8 for i in used], np.int64)
        codes = np.frombuffer(b"".join(self.links[i] for i in used), np.int64)
        pairs, links = np.unique(codes, return_inverse=True)
        totals = np.bincount(links, np.repeat(times, n_links), len(pairs)).astype(np.int64)
        counts = np.array(self.counts).reshape(-1, 3)[used]
        by_document = _sums(counts[words], sizes)
        parts = 1 + max(len(words), len(links), len(pairs)) // ROW_VALUES
        pieces = lambda x: [x[len(x) * i // parts : len(x) * (i + 1) // parts] for i in range(parts)]
        raw = lambda x: pa.array([piece.astype(np.uint32).tobytes() for piece in pieces(x)])
        columns = {
            "block": pa.array([number] * parts, pa.int64()),
            "part": pa.array(range(parts), pa.int32()),
            "pairs": pa.array(pieces(pairs), pa.list_(pa.int64())),
            "times": pa.array(pieces(totals), pa.list_(pa.int64())),
            "docs": pa.array(pieces([i for i, *_ in self.rows]), pa.list_(id_type)),
            **{name: pa.array(pieces(by_document[:, k]), pa.list_(pa.int64())) for k, name in enumerate(("n_a", "n_b", "n_groups"))},
            "digests": pa.array(pieces([d for *_, d in self.rows]), pa.list_(pa.string())),
            "sizes": raw(sizes), "words": raw(words), "n_links": raw(n_links), "links": raw(links),
        }
        self.rows, self.n_words = [], 0
        if len(self.groups) > KEEP_WORDS // 2:
            self.forget({int(i) for i in used[times > 1]})
        return pa.RecordBatch.from_pydict(columns)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` of the given sizes, some of which may be 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _finished(block: pa.Table, known: pa.Table) -> pa.Table:
    """One row per document of a block, given the corpus-wide count of each of its links and whether it is the best for its piece."""
    order = np.argsort(known["pair"].to_numpy())
    figures = np.stack([known[c].to_numpy()[order].astype(np.int64) for c in ("best", "n")], axis=1)
    block = block.sort_by("part")
    sizes, words, n_links, links = (np.frombuffer(b"".join(block[c].to_pylist()), np.uint32).astype(np.int64) for c in ("sizes", "words", "n_links", "links"))
    best, total = _sums(_sums(figures[links], n_links)[words], sizes).T
    docs, n_a, n_b, n_groups, digests = (pc.list_flatten(block[c]) for c in ("docs", "n_a", "n_b", "n_groups", "digests"))
    # Walking along a group, each link but the last ends one token, or two where both end together.
    n_links = pc.subtract(pc.add(n_a, n_b), n_groups)
    names = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return pa.table([docs, n_a, n_b, n_groups, n_links, pa.array(best), pa.array(total), digests], names)


def align(docs: DataFrame, ranks: dict[bytes, int], model: bytes, range_bytes: int = RANGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Alignment figures of every row of ``docs`` (``doc_id``, ``text``).

    ``n_a`` and ``n_b`` count the tokens of the byte-level and of the piece
    vocabulary, ``n_groups`` the groups and ``n_links`` the links.  ``n_best``
    counts the links that are their piece's most frequent in the corpus, and
    ``count_sum`` adds up how often each link occurs there.  ``groups_sha256``
    is a digest of the groups, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens, and neither have texts that the pieces
    don't spell exactly.  Rows with the same id are aligned one by one.  Texts
    of more than ``range_bytes`` characters are split into byte ranges and
    aligned in several tasks; others are aligned where they are read.

    Each task numbers its blocks of documents, keeps each distinct link of a
    block once and stores a block as many short rows.  Only these meet the corpus-wide counts, so no table of all
    pairs is sent to a task and frequent pairs cost no more than others.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((ranks, model))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"block long, part int, pairs array<long>, times array<long>, docs array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>, "
        "digests array<string>, sizes binary, words binary, n_links binary, links binary"
    )

    def blocks(first: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block, number = Block(Aligner(*sent.value)), (2 * TaskContext.get().partitionId() + first) << 32
            id_type = None
            for batch in batches:
                id_type = batch.column(0).type
                for part in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)):
                    for doc_id, content in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                        if first:
                            block.add_fragment(doc_id, pickle.loads(content))
                        else:
                            block.add_text(doc_id, content)
                    if block.n_words >= block_words or len(block.groups) > KEEP_WORDS:
                        yield block.take(number, id_type)
                        number += 1
            if block.rows:
                yield block.take(number, id_type)

        return run

    long = F.coalesce(F.length("text"), F.lit(0)) > range_bytes
    short = docs.where(~long).select("doc_id", "text").mapInArrow(blocks(0), schema)
    whole = _long_documents(docs.where(long).select("doc_id", "text"), sent, range_bytes)
    aligned = cut(short.unionByName(whole.mapInArrow(blocks(1), schema)), "aligned", row_group_bytes=ROW_GROUP_BYTES)

    asked = aligned.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("block", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    piece = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    counts = cut(asked.groupBy("pair").agg(F.sum("times").alias("n")).withColumn("piece", piece), "links")
    most = counts.groupBy("piece").agg(F.max("n").alias("most"))  # one row per piece of the vocabulary
    scored = counts.join(most, "piece").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    replies = asked.join(scored, "pair").select(F.col("block").alias("_block"), "pair", "n", "best")
    result = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.groupBy("block").cogroup(replies.groupBy("_block")).applyInArrow(_finished, result)


def _long_documents(docs: DataFrame, sent, range_bytes: int) -> DataFrame:
    """(``doc_id``, ``fragment``) of very long documents: ranges aligned in tasks of their own, then composed as a tree."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        document = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for number, part in enumerate(ranges(" " + text, range_bytes)):
                    yield pd.DataFrame([(document, doc_id, number, *part)], columns=["document", "doc_id", "number", "first", "begin", "end", "text"])
                document += 1

    def fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*sent.value)
        for batch in batches:
            own = [pickle.dumps(aligner.of_range(*row)) for row in batch[["text", "first", "begin", "end"]].itertuples(index=False)]
            yield batch[["document", "doc_id", "number"]].assign(fragment=own)

    def composed(rows: pd.DataFrame) -> pd.DataFrame:
        found = compose_all(list(map(pickle.loads, rows.sort_values("number")["fragment"])))
        return rows.iloc[:1][["document", "doc_id"]].assign(number=rows["number"].min() // FRAGMENTS, fragment=[pickle.dumps(found)])

    parts = cut(docs.mapInPandas(split, f"document long, doc_id {kind}, number long, first long, begin long, end long, text string"), "ranges")
    schema = f"document long, doc_id {kind}, number long, fragment binary"
    found = parts.repartition("document", "number").mapInPandas(fragments, schema)
    last = parts.agg(F.max("number")).first()[0] or 0
    while True:
        found = found.groupBy("document", F.floor(F.col("number") / FRAGMENTS)).applyInPandas(composed, schema)
        found, last = cut(found, "fragments"), last // FRAGMENTS
        if not last:
            return found.select("doc_id", "fragment")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level and the piece vocabulary over every document."""
    with open(vocabulary_path(PIECE_VOCABULARY), "rb") as file:
        model = file.read()
    return align(read_table(spark, data_dir, "documents"), read_ranks(vocabulary_path(BYTE_VOCABULARY)), model)
