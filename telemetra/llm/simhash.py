"""Near-duplicate documents by SimHash, with pigeonring filtering of candidates.

A fingerprint's bits are split into segments on a ring.  If two fingerprints
differ in at most two bits, then from some segment on, every chain of
consecutive segments differs in at most its share of the two bits: none up to
nearly half the ring, then one, and two in all.  Candidates share a chain that
may not differ and must pass the longer ones before the full Hamming distance is
taken.  The more fingerprints there are, the more segments the ring has, so that
few share a chain by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.components import components
from telemetra.session import cut, read_table

#: Numbers of segments that a ring may have, and the bits of its chains that may not differ.
RINGS = {3: 21, 8: 24, 16: 28, 32: 30}

#: Fingerprints that share a chain by chance, at most; beyond that the ring gets more segments.
BY_CHANCE = 4

#: Fingerprints that may share a chain and still be compared with each other.
CROWD = 64


def simhash(text: bytes, shingle: int = 3) -> int:
    """The 64-bit fingerprint of one text as a signed number; 0 without words.

    A bit is set if it is set in over half of the hashes of all shingles,
    repeats included.  A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()  # on bytes: A-Z, and the six ASCII white-space characters
    if not words:
        return 0
    line = b" ".join(words)
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(blanks + 1).tolist()]
    ends = [*blanks.tolist(), len(line)][min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends)], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """``simhash`` of a text column; null counts as empty."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t.encode(), shingle) if t else 0 for t in batch], dtype="int64")

    return hashed(text)


def _rotated(bits: Column, by: int) -> Column:
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by)) if by else bits


def _leading(bits: Column, n: int) -> Column:
    return F.shiftrightunsigned(bits, 64 - n)


def ring_size(fingerprints: int) -> int:
    """Segments for a number of distinct fingerprints."""
    return next((m for m, bits in RINGS.items() if fingerprints <= BY_CHANCE << bits), max(RINGS))


def close_pairs(prints: DataFrame, segments: int | None = None) -> DataFrame:
    """Links (``a``, ``b``) that connect all of ``prints`` (``id``, ``bits``) at two or fewer differing bits.

    ``bits`` must be distinct.  Where texts are much alike, thousands of
    fingerprints can share a chain, which would give a quadratic number of
    pairs.  From ``CROWD`` on they are linked exactly without pairs: two of them
    differ in at most two bits exactly if some value lies within one bit of
    both, so all that lie within one bit of a value (65 at most) are linked to
    the first of them.
    """
    segments = segments or ring_size(prints.count())
    borders = [64 * i // segments for i in range(segments)]
    equal = (segments + 1) // 2 - 1  # segments of a chain that may not differ
    widths = [(borders[(i + equal) % segments] - first) % 64 for i, first in enumerate(borders)]
    ring = F.explode(
        F.array(
            *(
                F.struct(F.lit(i).alias("segment"), _leading(_rotated(F.col("bits"), first), width).alias("key"), _rotated(F.col("bits"), first).alias("turned"))
                for i, (first, width) in enumerate(zip(borders, widths))
            )
        )
    )
    keyed = cut(prints.select("id", "bits", ring.alias("r")).select("id", "bits", "r.*"), "segments")
    crowded = cut(keyed.groupBy("segment", "key").count().where(F.col("count") > CROWD).drop("count"), "crowded")

    calm = keyed.join(crowded, ["segment", "key"], "left_anti")
    a, b = calm.alias("a"), calm.alias("b")
    differ = F.col("a.turned").bitwiseXOR(F.col("b.turned"))
    chain = F.bit_count(_leading(differ, 64 - -(-64 // segments))) <= 1  # all segments but the last, which is never wider
    pairs = a.join(
        b,
        (F.col("a.segment") == F.col("b.segment")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")) & chain & (F.bit_count(differ) <= 2),
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))

    flips = [F.lit(0), *(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64))]
    near = F.explode(F.array(*(F.col("bits").bitwiseXOR(flip.cast("long")) for flip in flips)))
    groups = (
        keyed.join(crowded, ["segment", "key"], "left_semi").select("id", "bits").distinct()
        .select("id", near.alias("near")).groupBy("near").agg(F.min("id").alias("a"), F.collect_list("id").alias("ids"))
    )
    return pairs.unionByName(groups.where(F.size("ids") > 1).select("a", F.explode("ids").alias("b")).where("a <> b"))


def _grouped(prints: DataFrame) -> DataFrame:
    """``prints`` (``id``, ``bits`` and others) with ``component_id``, the smallest ``id`` of each group."""
    distinct = cut(prints.groupBy("bits").agg(F.min("id").alias("id")), "distinct")
    roots = components(close_pairs(distinct))
    named = distinct.join(roots, distinct["id"] == roots["node"], "left").select(
        "bits", F.coalesce("root", "id").alias("component_id")
    )
    return prints.join(named, "bits").select(*prints.columns, "component_id")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """(``doc_id``, ``bits``, ``component_id``) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints at two or fewer differing bits.  Texts without words have
    fingerprint 0 and are linked like any others.  Equal fingerprints are
    compared once, so any number of copies costs one comparison.  A row without
    an id belongs to the group of an equal fingerprint that has one, or else to
    none.
    """
    prints = cut(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle).alias("bits")), "fingerprints")
    return _grouped(prints).withColumnRenamed("id", "doc_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest ``doc_id`` stays.

    Rows are compared by their texts alone, also without a ``doc_id`` or where
    one id has several texts.  A row without an id stays only if its whole group
    has none.
    """
    # The number is written with its row: computed again, it could be another.
    rows = cut(docs.select("*", F.monotonically_increasing_id().alias("_row"), fingerprint(F.col("text")).alias("_bits")), "fingerprints")
    grouped = _grouped(rows.select(F.col("_row").alias("id"), F.col("_bits").alias("bits"), "doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "id"))
    stay = grouped.groupBy("component_id").agg(first["id"].alias("id"))
    # The others are few and without texts.  While their written list is small, Spark sends it to the texts; beyond that it joins by row.
    others = cut(grouped.select("id").join(stay, "id", "left_anti").select(F.col("id").alias("_row")), "others")
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
