"""Packed products and mined triples against plain integer arithmetic."""

import math
import random

import numpy as np

from telemetra.llm import negatives


def plain(rows, anchors, positives=5, most=3):
    """Triples from all rows, in Python's integers."""
    whole = lambda v: [math.floor(256 * x) for x in v]
    good = lambda r: None not in r and r[2] and all(x is not None and math.isfinite(x) for x in r[2])
    rows = [(i, label, whole(v)) for i, label, v in {(i, l, tuple(v) if v else None) for i, l, v in rows if good((i, l, v))}]
    found = set()
    for i, label, v in rows:
        if i not in anchors:
            continue
        scored = sorted(((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i and len(w) == len(v)))
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [(s, k) for s, k, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            found |= {(i, j, rank, k, -p, -s) for rank, (s, k) in enumerate(hard[:most], 1)}
    return found


def test_packed_products():
    rng = np.random.default_rng(5)
    for low, high, size, n in [(-256, 257, 64, 101), (0, 1, 3, 5), (-3, 4, 8, 1), (-(10**6), 10**6, 30, 7), (-(2**30), 2**30, 40, 9), (5, 6, 2, 4)]:
        a, b = (rng.integers(low, high, (k, size)) for k in (6, n))
        want = a.astype(object) @ b.astype(object).T
        far = (1 << 63) - 1
        assert (negatives.inner_products(a.astype(float), b.astype(float)) == np.clip(want, -far, far)).all()


def test_against_all_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROW_BLOCK", 70)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 9)
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, rng.randrange(4), [round(x + rng.gauss(0, 0.4), 1) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(1000 + i, i % 2, [0.5] * 6) for i in range(90)]  # many copies of one vector, so many ties
    rows += [(2000, 1, None), (2001, None, [0.1] * 6), (2002, 1, []), (2003, 1, [0.1, None] * 3), (2004, 1, [float("nan")] * 6), (2005, 1, [float("inf")] * 6)]
    rows += [(2006, 1, [0.0] * 6), (2007, 2, [0.0] * 6), (2008, 1, [0.3] * 2), (2009, 1, [0.3] * 2), (2010, 2, [0.2] * 2), (2011, 9, [1.0] * 6), (None, 1, [0.5] * 6)]
    rows += rows[:3]
    anchors = {i for i, *_ in rows if i is not None and i % 10 == 0 or i in (2006, 2008, 2011)}
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, vector array<float>, rank int")
    exact = [(r.vec_id, r.label, r.vector) for r in vectors.collect()]  # components as stored
    found = [tuple(r) for r in negatives.hard_negatives(vectors, vectors.where(vectors.vec_id.isin(*anchors))).collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == plain(exact, anchors)
    assert negatives.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0
