"""Recall and exact distances against brute force, with copies and unusable vectors."""

import numpy as np

from telemetra.llm import neighbours


def test_recall(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 24)) * 3
    vectors = centres[rng.integers(20, size=3000)] + rng.normal(size=(3000, 24))
    vectors[500:900] = vectors[500]  # copies
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5001, [0.0] * 24, 1), (5002, [float("nan")] * 24, 1), (5003, [None] + [1.0] * 23, 1), (5100, [1.0, 2.0], 1), (3, vectors[3].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, rank int")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), shard_vectors=900).collect()
    by_query = {}
    for r in found:
        by_query.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(by_query) == set(range(0, 3000, 20))
    hits = 0
    for query, own in by_query.items():
        own.sort()
        assert [r for r, *_ in own] == list(range(1, 11)) and query not in {i for _, i, _ in own}
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(3000), far))[:10]
        assert np.allclose([s for *_, s in own], far[[i for _, i, _ in own]], rtol=1e-12)
        hits += len(set(best.tolist()) & {i for _, i, _ in own})
    assert hits >= 0.95 * 10 * len(by_query)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, vector array<double>")
    found = neighbours.nearest(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 9)) for r in found] == [(1, round(2**0.5, 9)), (2, round(2**0.5, 9))]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
