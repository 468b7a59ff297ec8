"""Hard negatives for training embeddings: near an anchor, but of another label.

Every anchor is scored against all rows by exact integer inner products.  The
products are Kronecker-packed: components of several rows, made non-negative by
a bias, share one wide integer in fields so wide that sums can't spill over.
One multiplication per anchor component then serves all of these rows, and
their scores are read from the fields of the sum.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.session import cut, read_table

POSITIVES = 5
NEGATIVES = 3

#: Anchors and rows that meet in one task.
ANCHOR_BLOCK = 4096
ROW_BLOCK = 8192

#: Anchors scored at once; bounds a task's memory.
TOGETHER = 256

#: Integers up to this many bits are exact in a double, which is what linear algebra libraries multiply fastest.
WIDE_BITS = 53

#: Scores are stored in 64 bits; larger ones become the nearest that fits.
FARTHEST = (1 << 63) - 1


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors, by anchor and row."""
    low_a, low_r = anchors.min(), rows.min()
    a, r = anchors - low_a, rows - low_r
    # Through Python's integers, as the bound itself may not fit a double.
    width = (int(a.max()) * int(r.max()) * a.shape[1]).bit_length() or 1
    if width > WIDE_BITS:  # not even one field fits
        exact = np.frompyfunc(int, 1, 1)
        return np.clip(exact(anchors) @ exact(rows).T, -FARTHEST, FARTHEST).astype(np.int64)
    fields = WIDE_BITS // width
    places = np.concatenate([r, np.zeros((-len(r) % fields, r.shape[1]))]).reshape(-1, fields, r.shape[1])
    packed = sum(places[:, f] * 2.0 ** (width * f) for f in range(fields))
    sums = (a @ packed.T).astype(np.int64)
    unpacked = np.stack([sums >> width * f & (1 << width) - 1 for f in range(fields)], axis=2).reshape(len(a), -1)[:, : len(r)]
    bias = low_r * anchors.sum(axis=1)[:, None] + low_a * rows.sum(axis=1)[None, :] - low_a * low_r * a.shape[1]
    return unpacked + bias.astype(np.int64)


def highest(scores: np.ndarray, among: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores ``among`` the given places, ties to the smaller id."""
    own = scores[among]
    if len(among) > k:
        least = np.partition(own, -k)[-k]
        among, own = among[own >= least], own[own >= least]
    return among[np.lexsort((ids[among], -own))[:k]]


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct (``vec_id``, ``label``, ``vector``) with ``vector`` in whole numbers, without rows that take no part.

    Those are rows with a null id, label or vector, an empty vector, or a null or
    non-finite component.  A component x becomes the whole number floor(256 x).
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    return found.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").where(~bad).distinct()


def _blocks(rows: DataFrame, size: int) -> int:
    return max(1, -(-rows.count() // size))


def _meet(anchors: DataFrame, rows: DataFrame, choose: Callable, schema: str) -> DataFrame:
    """What ``choose`` finds for each anchor in every block of ``rows``.

    Anchors and rows are dealt to blocks by a hash, and each block of anchors
    meets each block of rows in a task of its own.  ``choose`` takes an anchor,
    its scores, and the labels and ids of the rows.
    """
    n_anchors, n_rows = _blocks(anchors, ANCHOR_BLOCK), _blocks(rows, ROW_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id", "label", "vector"), F.lit(n)).cast("int")
    left = anchors.withColumns({"_a": deal(n_anchors), "_width": F.size("vector")}).withColumn("_r", every(n_rows))
    right = rows.withColumns({"_r": deal(n_rows), "_width": F.size("vector")}).withColumn("_a", every(n_anchors))
    columns = [part.split()[0] for part in schema.split(", ")]

    def run(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(others):
            ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
            vectors = np.floor(256 * np.stack(others["vector"].to_numpy()))
            for begin in range(0, len(own), TOGETHER):
                part = own.iloc[begin : begin + TOGETHER]
                scores = inner_products(np.floor(256 * np.stack(part["vector"].to_numpy())), vectors)
                for anchor, row in zip(part.itertuples(index=False), scores):
                    found += choose(anchor, row, labels, ids)
        return pd.DataFrame(found, columns=columns)

    keys = ("_a", "_r", "_width")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(run, schema)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = 50, most: int = 95) -> DataFrame:
    """Training triples (``anchor_id``, ``positive_id``, ``rank``, ``negative_id``) with both scores.

    Both tables have ``vec_id``, ``label`` and ``vector``.  An anchor's positives
    are the ``positives`` other rows of its label with the highest scores.  For
    each, the ``negatives`` highest rows of other labels are returned whose
    score is ``least`` to ``most`` per cent of the positive's: nearer ones are
    often mislabelled, farther ones too easy.  Ties go to the smaller id.

    Repeated rows count once; rows that share an id with the anchor are never
    its partners.  Vectors of other lengths than the anchor's are not compared.
    Scores beyond 64 bits become the nearest that fits.  An anchor without a
    positive, or an empty table, gives no rows.
    """
    rows, asked = cut(usable(vectors), "vectors"), cut(usable(anchors), "anchors")

    def nearest_alike(anchor, scores, labels, ids):
        alike = np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id))
        return [(anchor.vec_id, anchor.label, anchor.vector, ids[i], scores[i]) for i in highest(scores, alike, ids, positives)]

    first = Window.partitionBy("vec_id", "label", "vector").orderBy(F.desc("score"), "positive_id")
    found = _meet(asked, rows, nearest_alike, "vec_id long, label long, vector array<double>, positive_id long, score long")
    best = found.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= positives)
    pairs = cut(best.groupBy("vec_id", "label", "vector").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("score").alias("limits")), "positives")

    def nearest_others(anchor, scores, labels, ids):
        other = np.flatnonzero((labels != anchor.label) & (ids != anchor.vec_id))
        own = scores[other].astype(float) if abs(scores).max() > FARTHEST // 100 else scores[other]
        triples = []
        for positive_id, limit in zip(anchor.positive_ids, map(int, anchor.limits)):
            within = other[(100 * own >= least * limit) & (100 * own <= most * limit)]
            triples += [(anchor.vec_id, anchor.label, positive_id, ids[i], limit, scores[i]) for i in highest(scores, within, ids, negatives)]
        return triples

    order = Window.partitionBy("anchor_id", "label", "positive_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    schema = "anchor_id long, label long, positive_id long, negative_id long, positive_score long, negative_score long"
    return _meet(pairs, rows, nearest_others, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, among all.

    Every seventh row gets the next of the ten labels first, so that some near
    neighbours carry another label.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", moved.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))
