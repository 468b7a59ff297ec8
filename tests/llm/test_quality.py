"""Measures against a plain loop; verdicts on small groups with known outliers."""

import random
import re

from telemetra.llm import quality


def plain(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)"""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(inside)


def test_measures(spark):
    rng = random.Random(6)
    texts = [None, "", " \n \n", "a", "a b c d e f g h", "x " * 30, "a\xa0b\x1cc é🙂 $&|", "one\r\none\n one\none\n\n\n"]
    for _ in range(60):
        texts.append("".join(rng.choice(["a", "b", "cc", "é#"]) + rng.choice(" " * 9 + "\n\t") for _ in range(rng.randrange(60))))
    part = " ".join(str(i) for i in range(12))
    texts.append(f"{part} x {part} y z {part[3:]} " + " ".join(map(str, range(100, 3000))))
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int")
    found = {r[0]: tuple(r[1:]) for r in quality.measured(docs).select("doc_id", *(f"_measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))).collect()}
    for i, text in enumerate(texts):
        assert found[i] == plain(text), repr(text)


def test_verdicts(spark):
    rng = random.Random(7)
    text = lambda mark: " ".join(f"w{rng.randrange(10**6)}{mark}" for _ in range(40))
    rows = [(i, text(""), "en", "prose") for i in range(60)]
    rows += [(100 + i, text("&|"), "en", "code") for i in range(60)]  # symbols are usual in this source
    rows += [(200, text("&|"), "en", "prose"), (201, text("&|"), "en", "small"), (202, text(""), None, None), (203, "short", "en", "prose"), (204, None, None, "code")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.judged(docs).where("_kept").collect()}
    assert kept >= {*range(60), *range(100, 160), 202}
    assert not kept & {200, 203, 204}
    stay = quality.good_documents(docs)
    assert stay.columns == docs.columns and {r.doc_id for r in stay.collect()} == kept
    assert quality.judged(docs.limit(0)).count() == 0


def test_small_sources_have_their_own_normal(spark):
    """Symbols are usual in two small sources of a language that has few elsewhere."""
    words = lambda i, marked, mark="&": " ".join(f"w{i:05}{k:02}" + mark * (k < marked) for k in range(40))
    rows = [(i, words(i, 0), "en", "prose") for i in range(3000)]
    rows += [(4000 + i, words(i, 28), "en", "notes") for i in range(499)]  # 8 % symbols
    rows += [(5000 + i, words(i, 40, "||"), "en", "tables") for i in range(100)]  # 20 % symbols
    rows += [(6000, words(0, 28), "en", "prose"), (6001, words(0, 40, "&" * 8), "en", "notes"), (6002, words(0, 40), "en", "single")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.judged(docs).where("not _kept").collect()} == {6000, 6001, 6002}


def test_each_row_has_its_own_verdict(spark):
    """Rows without an id, and rows that share one; an extra column has the name of a measure."""
    good = " ".join(f"w{i}" for i in range(40))
    rows = [(None, good, "en", None, 1), (None, "short", "en", None, 2), (7, good, None, "a", 3), (7, "short", None, "a", 4), (7, good, None, "a", 5), (8, None, None, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    stay = quality.good_documents(docs)
    assert stay.columns == docs.columns and sorted(r.n_words for r in stay.collect()) == [1, 3, 5]


def test_no_text_is_shuffled(spark):
    """Texts stay in the task that read them: the only shuffles carry sketches and fences."""
    docs = spark.createDataFrame([(i, "w " * 30, "en", "a") for i in range(9)], "doc_id long, text string, lang string, source string")
    plan = quality.good_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
