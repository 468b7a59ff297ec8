"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

BPE merges the adjacent pair of lowest rank, leftmost first, until no pair is
in the vocabulary.  Scanning all pairs for each merge costs quadratic time on
long pieces without a break.  Here a segment tree over the byte positions holds
the leftmost minimum, so a merge costs a few point updates of logarithmic depth.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.pieces import PIECES, TextEncoder, read_ranks, vocabulary_path
from telemetra.session import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece.

    A leaf of the tree stands for the pair that starts at its byte and holds
    ``rank * size + position``; the root is then the leftmost pair of lowest
    rank.  ``after`` and ``before`` link the live tokens by their first byte.
    """
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    n = len(piece)
    if n == 0:
        return []
    size = 1 << (n - 1).bit_length()
    none = len(ranks) * size + size << 8  # above any pair
    tree = [none] * (2 * size)
    get = ranks.get
    for i in range(n - 1):
        rank = get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for i in range(size - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while tree[1] < none:
        at = tree[1] % size
        gone = after[at]
        end = after[at] = after[gone]
        changes = [(gone, none)]
        if end < n:
            before[end] = at
            rank = get(piece[at : after[end]])
            changes.append((at, none if rank is None else rank * size + at))
        else:
            changes.append((at, none))
        left = before[at]
        if left >= 0:
            rank = get(piece[left:end])
            changes.append((left, none if rank is None else rank * size + left))
        for leaf, value in changes:
            i = size + leaf
            if tree[i] == value:
                continue
            tree[i] = value
            while i > 1:
                other = tree[i ^ 1]
                i >>= 1
                least = value if value < other else other
                if tree[i] == least:
                    break
                tree[i] = value = least
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


def text_encoder(ranks: dict[bytes, int], keep: int = 600_000) -> TextEncoder:
    """Encodes texts by ``merge_piece``, each distinct piece once while it is kept."""
    known: dict[str, bytes] = {}

    def encode_chunk(chunk: str) -> bytes:
        found = []
        for piece in PIECES.findall(chunk):
            ids = known.get(piece)
            if ids is None:
                if len(known) > keep:
                    known.clear()
                ids = known[piece] = array("I", merge_piece(piece.encode(), ranks)).tobytes()
            found.append(ids)
        return b"".join(found)

    return TextEncoder(encode_chunk, keep)


def encode(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``doc_id``, ``ids array<int>``) of every text; null and empty texts have no ids.

    Special tokens written out in a text are ordinary text.  Rows stay where
    they are: nothing is shuffled, and other columns are not read.  ``ranks``
    is sent to each executor once and is as large as the vocabulary.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(sent.value)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = [encoder(text) if text else b"" for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["doc_id", "ids"]
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"doc_id {kind}, ids array<int>"
    )


def decode(spark: SparkSession, ids: str | Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of ids stands for; null ids give null."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    sent = spark.sparkContext.broadcast(tokens)

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = sent.value.__getitem__
        for batch in batches:
            yield pd.Series([None if row is None else b"".join(map(token, row.tolist())) for row in batch], dtype=object)

    return joined(ids)


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and return a digest of both.

    Equal digests across runs or machines show equal ids without comparing
    them; the digest of the decoded bytes equals that of the text.
    """
    ranks = read_ranks(vocabulary or vocabulary_path(VOCABULARY))
    coded = encode(read_table(spark, data_dir, "documents"), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(spark, "ids", ranks), 256).alias("decoded_sha256"),
    )
