"""Language prediction: held-out accuracy on small invented corpora, backoff and odd texts."""

import random

from pyspark.sql import functions as F

from telemetra.llm import language

# Invented prose: words drawn from the most common ones of each language.
WORDS = {
    "en": "the of and to in is that it was for on are with they be at have this from by word what some there".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o".split(),
}


def corpus(n):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(WORDS))
        rows.append((i, " ".join(rng.choices(WORDS[lang], k=rng.randrange(4, 40))), lang, 1.0))
    return rows


def test_held_out_accuracy(spark, tmp_path):
    odd = [(1000, None, "en", None), (1001, "", None, None), (1002, "123 !?", "de", None), (1003, "the of and", None, None), (1003, "the of and", None, None), (1004, "the of and to " * 30_000, "en", None)]
    docs = spark.createDataFrame(corpus(400) + odd, "doc_id long, text string, lang string, score double")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = language.document_languages(spark, str(tmp_path))
    assert found.count() == docs.count()
    right = found.join(docs.drop("score"), "doc_id").where("held_out AND doc_id < 1000").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in found.where("doc_id >= 1000").collect()}
    assert by_id[1000] == by_id[1001] == by_id[1002] == ("und", 0.0)
    assert by_id[1003][0] == by_id[1004][0] == "en"


def test_backoff_and_kept_scores():
    from collections import Counter

    model = language.LanguageModel({k: Counter(w) for k, w in WORDS.items()}, keep=3)
    assert model("xunder zuder")[0] == "de"  # unseen words
    text = "the of and to in is that it was for on are"
    assert model(text)[0] == "en"
    full = language.LanguageModel({k: Counter(w) for k, w in WORDS.items()})
    assert abs(full(text)[1] - model(text)[1]) < 1e-6
    assert language.LanguageModel({})("text") == ("und", 0.0)


def test_every_learnt_word_counts():
    """Two languages share their n-grams but no word; one has far more words."""
    from collections import Counter
    from itertools import product

    words = ["".join(w) for w in product("abcdefghij", repeat=5)]
    few = random.Random(5).sample(words, 20_000)
    model = language.LanguageModel({"a": Counter(set(words) - set(few)), "z": Counter(few)})
    assert {model(w)[0] for w in few[:500]} == {"z"}


def test_filter(spark):
    rows = [(i, t, lang, "s") for i, t, lang, _ in corpus(60)]
    docs = spark.createDataFrame(rows + [(90, None, "en", "s"), (91, "the of and to in", None, None)], "doc_id long, text string, lang string, lang_pred string")
    kept = language.in_known_language(docs)
    assert kept.columns == docs.columns
    by_id = {r.doc_id: r.lang for r in kept.collect()}
    assert 90 not in by_id and by_id[91] == "en" and len(by_id) >= 58
    assert language.in_known_language(docs.limit(0)).count() == 0
