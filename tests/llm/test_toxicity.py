"""The index against all products; held-out accuracy on invented texts with telling words."""

import random

import numpy as np
from pyspark.sql import functions as F

from telemetra.llm import toxicity


def test_index_against_all_products():
    rng = random.Random(8)
    vector = lambda n: {t: rng.choice([0.25, 0.5, 1.0, rng.random() + 0.01]) for t in rng.sample(range(12), n)}
    arrays = lambda v: (np.array(list(v), int), np.array(list(v.values()), float))
    for n in (300, 5, 1):
        vectors = [vector(rng.randrange(1, 6)) for _ in range(n)]
        index = toxicity.BlockMaxIndex([arrays(v) for v in vectors], 12, block=8)
        for _ in range(100):
            query = vector(rng.randrange(0, 5))
            products = [(sum(w * v.get(t, 0) for t, w in query.items()), i) for i, v in enumerate(vectors)]
            want = sorted((p for p in products if p[0] > 0), key=lambda p: (-p[0], p[1]))[:7]
            assert [round(p, 9) for p, _ in index.nearest(*arrays(query), 7)] == [round(p, 9) for p, _ in want]


def test_scores_against_plain_cosines():
    """Evidence comes from every example that shares a word; "grumpf" is invented and stands for an insult."""
    rng = random.Random(5)
    text = lambda toxic: " ".join([*(f"{a}{b}" for a, b in zip(rng.choices("abcdefgh", k=12), rng.choices("klmnopqr", k=12))), *["grumpf"] * toxic])
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    counts = [(i, c := toxicity.word_counts(t), toxicity.sketch(c), label) for i, t, label in rows]
    model = toxicity.ToxicityModel(counts, 0.25)
    unit = {i: dict(zip(*map(list, model.vector(c)))) for i, c, *_ in counts}
    for query in [text(0), text(1), "ak", "zz", rows[3][1]]:
        own = dict(zip(*map(list, model.vector(toxicity.word_counts(query)))))
        cosines = {i: sum(w * own.get(t, 0) for t, w in v.items()) for i, v in unit.items()}
        score, evidence = model(query)
        want = sorted((c for c in cosines.values() if c > 0), reverse=True)[: toxicity.NEIGHBOURS]
        assert [round(cosines[i], 9) for i in evidence] == [round(c, 9) for c in want]
        stands_for = [0.75 / 150, 0.25 / 50]
        votes = [(cosines[i] * stands_for[rows[i][2]], rows[i][2]) for i in evidence]
        one = sum(stands_for[rows[i][2]] for i in evidence) / max(1, len(evidence)) or 1.0
        total = sum(v for v, _ in votes) + one
        assert abs(score - (sum(v * label for v, label in votes) + one * model.unmatched) / total) < 1e-9
    assert model(text(1))[0] > 0.5 > 0.1 > model(text(0))[0]


def test_documents(spark, tmp_path):
    # Invented texts; "grumpf" and "blarg" stand for insults.
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        words = [f"w{'abcdefghij'[rng.randrange(10)]}{'abcdefghij'[rng.randrange(10)]}" for _ in range(30)]
        toxic = i % 5 == 0
        if toxic:
            words.insert(rng.randrange(30), rng.choice(["grumpf!", "Blarg"]))
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic) if i % 7 else None))
    rows += [(1000, None, 0.1), (1001, "", 0.1), (1002, "grumpf " * 50_000, 0.1), (1002, "grumpf", 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = toxicity.document_toxicity(spark, str(tmp_path))
    assert found.count() == len(rows)
    right = F.avg(((F.col("doc_id") % 5 == 0) == (F.col("predicted") == 1)).cast("int"))
    assert found.where("held_out AND doc_id < 1000").select(right).first()[0] > 0.98
    odd = {r.doc_id: r.predicted for r in found.where("doc_id >= 1000").collect()}
    assert odd == {1000: 0, 1001: 0, 1002: 1}


def test_nothing_to_learn_from():
    model = toxicity.ToxicityModel([], 0.0)
    assert model("any text") == (0.0, []) and model(None) == (0.0, [])
