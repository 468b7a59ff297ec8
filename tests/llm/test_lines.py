"""Shared lines against a plain loop."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from telemetra.llm import lines


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def plain(rows, least_documents=3, least_chars=20, batches=4):
    """{row number: (text left, lines, dropped lines)}"""
    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc_id)
    found = {}
    for n, (doc_id, text) in enumerate(rows):
        own = (text or "").split("\n")
        keep = []
        for line in own:
            who = holders[key(line)]
            last = max((i for i in who if i is not None), default=None)
            if len(key(line)) < least_chars or len(who) < least_documents or doc_id is None or doc_id >= last:
                keep.append(line)
        found[n] = ("\n".join(keep), len(own), len(own) - len(keep))
    return found


def check(spark, rows, **settings):
    docs = spark.createDataFrame([(i, text, n, "x") for n, (i, text) in enumerate(rows)], "doc_id long, text string, at int, line string")
    found = lines.without_shared_lines(docs, **settings)
    assert found.columns == [*docs.columns, "_lines"]
    assert {r["at"]: tuple(r["_lines"]) for r in found.collect()} == plain(rows, **settings)


def test_against_plain_loop(spark):
    rng = random.Random(4)
    common = [f"A passage number {i} that many share" for i in range(6)] + ["too short", "", "É" * 20, "é" * 20, "\x1cedge of twenty chars"]
    rows = []
    for i in range(120):
        own = [rng.choice(common) if rng.random() < 0.4 else f"line {rng.randrange(10**9)} of this text alone" for _ in range(rng.randrange(8))]
        own = [rng.choice(["", " ", "\t"]) + (line.upper() if rng.random() < 0.3 else line) + rng.choice(["", "\r", "  "]) for line in own]
        rows.append((i * 3, "\n".join(own)))
    rows += [(None, common[0]), (None, None), (500, None), (501, ""), (502, "\n\n"), (503, common[0]), (503, common[0]), (504, "\n".join([common[1]] * 5))]
    rows += [(505, "\n".join([*common, "a line found nowhere else"] * 3000))]
    check(spark, rows)
    check(spark, rows[:60], least_documents=2, least_chars=0, batches=7)


def test_line_in_nearly_all_documents(spark):
    """The hot line stays once; every batch after the first few finds it settled."""
    check(spark, [(i, f"the same notice in every document\nbut line {i} is its own") for i in range(400)])


def test_runs_are_levelled(spark):
    runs = lines.LineRuns()
    for n in range(1, 8):
        runs.add(spark.createDataFrame([(bytes([k]), 1, n) for k in range(n)], "line binary, docs long, last long"))
        assert sorted(runs.levels) == [k for k in range(4) if n >> k & 1]
    want = {(bytes([k]), 7) for k in range(5)}
    assert {(bytes(r.line), r.last) for r in runs.shared().collect()} == want


def test_empty_table_and_plan(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert lines.without_shared_lines(docs.limit(0)).count() == 0
    a, b = lines.LineRuns(), lines.LineRuns()
    for run in (a, b):
        run.add(spark.range(50).select(F.unhex(F.md5(F.col("id").cast("string"))).alias("line"), F.lit(1).cast("long").alias("docs"), F.col("id").alias("last")))
    plan = lines.LineRuns._merged(a.levels[0], b.levels[0])._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "hashpartitioning" not in plan  # runs are merged where they lie
