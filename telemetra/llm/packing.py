"""Packing tokenised documents into fixed training windows with little padding.

Minimum bin slack: each window starts with the longest waiting piece, and a
subset-sum programme over a bitset of reachable lengths picks the multiset of
waiting lengths that comes closest to the room left.  Where that leaves a gap,
one more piece is cut to fill it.  Documents longer than a window first give
their full windows; what is left of them waits with the rest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.pieces import PATTERN, TextEncoder, read_ranks, vocabulary_path
from telemetra.session import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
WINDOW = 1024

#: Tokens that a task packs together; what they leave over waits for the next ones.
BLOCK_TOKENS = 8_000_000

#: Sequence ids of one partition start at its number times this.
SEQUENCES_PER_PARTITION = 1 << 33


def closest_fill(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``room``.

    ``lengths`` holds the lengths with a count, longest first.  Bit ``s`` of
    ``reach`` says that some choice sums to ``s``; the bitset after each length
    is kept, and walking back through them gives the counts.
    """
    full, mask = 1 << room, (2 << room) - 1
    reach, steps = 1, []
    for length in lengths:
        if length > room:
            continue
        before = reach
        for _ in range(min(counts[length], room // length)):
            reach |= (reach << length) & mask
        steps.append((length, before))
        if reach & full:
            break
    left, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        n = 0
        while not before >> left & 1:
            left -= length
            n += 1
        if n:
            taken[length] = n
    return taken


def fill_windows(counts: dict[int, int], window: int) -> Iterator[tuple[dict[int, int], int, int]]:
    """Full windows as ({length: pieces}, length of one more piece, tokens of it that fill the rest).

    They are taken out of ``counts``.  A window whose closest fill leaves a gap
    takes the gap's tokens from the longest piece still waiting, and the rest of
    that piece waits on.  A choice is repeated for as long as its lengths last.
    Pieces that don't make up a window together stay in ``counts``.
    """
    while lengths := sorted((k for k, n in counts.items() if n), reverse=True):
        longest = lengths[0]
        counts[longest] -= 1
        taken = closest_fill(counts, [k for k in lengths if counts[k]], window - longest)
        counts[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        gap = window - sum(k * n for k, n in taken.items())
        # What is left is longer than the gap, or it would have been taken.
        cut = next((k for k in lengths if counts[k] > taken.get(k, 0)), 0) if gap else 0
        if gap and not cut:
            return
        needed = {**taken, cut: taken.get(cut, 0) + 1} if gap else taken
        times = min(counts[k] // n for k, n in needed.items())
        for k, n in needed.items():
            counts[k] -= n * times
        if gap:
            counts[cut - gap] = counts.get(cut - gap, 0) + times
        for _ in range(times):
            yield taken, cut, gap


def cut_points(total: int, window: int) -> list[int]:
    """Where to cut ``total`` tokens in a row: full windows, then sizes that are powers of two."""
    cuts = list(range(window, total + 1, window))
    left, at = total % window, total - total % window
    for bit in reversed(range(left.bit_length())):
        if left >> bit & 1:
            at += 1 << bit
            cuts.append(at)
    return cuts


class Packer:
    """Packs documents as they arrive.  A piece is (document, start, length, sequence, offset)."""

    def __init__(self, first_sequence: int, window: int = WINDOW):
        self.next, self.window = first_sequence, window
        self.waiting: dict[int, list] = defaultdict(list)  # by length: (document, start)
        self.pieces: list[tuple] = []

    def add(self, document: object, n_tokens: int) -> None:
        full = n_tokens - n_tokens % self.window
        for start in range(0, full, self.window):
            self.pieces.append((document, start, self.window, self.next, 0))
            self.next += 1
        if n_tokens > full:
            self.waiting[n_tokens - full].append((document, full))

    def pack(self) -> None:
        """Fill windows for as long as the waiting pieces make up a whole one."""
        counts = {k: len(v) for k, v in self.waiting.items() if v}
        for taken, cut, gap in fill_windows(counts, self.window):
            offset = 0
            for length, n in taken.items():
                for _ in range(n):
                    self.pieces.append((*self.waiting[length].pop(), length, self.next, offset))
                    offset += length
            if gap:
                document, start = self.waiting[cut].pop()
                self.pieces.append((document, start, gap, self.next, offset))
                self.waiting[cut - gap].append((document, start + gap))
            self.next += 1

    def finish(self) -> None:
        """Put the rest in a row and cut it, so that no padding is needed at all."""
        rest = [(*piece, length) for length, found in self.waiting.items() for piece in found]
        self.waiting.clear()
        cuts = cut_points(sum(length for *_, length in rest), self.window)
        at, begun, cut = 0, 0, iter(cuts)
        end = next(cut, 0)
        for document, start, length in rest:
            while length:
                n = min(length, end - at)
                self.pieces.append((document, start, n, self.next, at - begun))
                start, length, at = start + n, length - n, at + n
                if at == end:
                    self.next, begun, end = self.next + 1, end, next(cut, end)


def token_encoder(ranks: dict[bytes, int]) -> TextEncoder:
    library = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return TextEncoder(lambda chunk: np.array(library.encode_ordinary(chunk), dtype="<u4").tobytes())


def pack_documents(
    docs: DataFrame,
    ranks: dict[bytes, int],
    window: int = WINDOW,
    separator: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Pieces of tokenised documents, each with its place in a training sequence.

    A document is its text's ids and then ``separator``; a null or empty text
    is the separator alone.  Every id lies in exactly one piece.  ``ids`` holds
    a piece's ids as little-endian unsigned 32-bit numbers, ready to be written
    to a flat token file.  Sequences hold ``window`` tokens; the last few of
    each partition hold a power of two of them, so none needs padding.

    Each partition packs its own documents in blocks of about ``block_tokens``,
    so rows with their tokens are never shuffled, no key can gather in one task
    and a lost task is simply run again.  Repeated ids of documents are packed
    like any others.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[id_column].dataType
    schema = (
        f"doc_id {kind.simpleString()}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(sent.value)
        end = np.array([separator], dtype="<u4").tobytes()
        packer = Packer(TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION, window)
        tokens: dict[int, tuple[object, bytes]] = {}  # of documents with pieces that aren't placed yet
        read = waiting = 0

        def placed() -> Iterator[pa.RecordBatch]:
            pieces, packer.pieces = packer.pieces, []
            for i in range(0, len(pieces), 2000):
                part = pieces[i : i + 2000]
                own = [tokens[p[0]] for p in part]
                columns = [
                    pa.array([x[0] for x in own], id_type),
                    *(pa.array([p[k] for p in part], pa.int64()) for k in (1, 2)),
                    pa.array([len(x[1]) // 4 for x in own], pa.int64()),
                    *(pa.array([p[k] for p in part], pa.int64()) for k in (3, 4)),
                    pa.array([x[1][4 * p[1] : 4 * (p[1] + p[2])] for x, p in zip(own, part)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)
            left = {document for found in packer.waiting.values() for document, _ in found}
            for document in tokens.keys() - left:
                del tokens[document]

        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = (encoder(text) if text else b"") + end
                    tokens[read] = (doc_id, ids)
                    packer.add(read, len(ids) // 4)
                    read, waiting = read + 1, waiting + len(ids) // 4
                    if waiting >= block_tokens:
                        packer.pack()
                        yield from placed()
                        waiting = 0
        packer.pack()
        packer.finish()
        yield from placed()

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(run, schema)


def packed_table(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of ``docs`` lies, with a checksum in place of its ids."""
    pieces = pack_documents(docs, read_ranks(vocabulary or vocabulary_path(VOCABULARY)))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packed_table(read_table(spark, data_dir, "documents"))
