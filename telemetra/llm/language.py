"""Language identification by word frequencies, with backoff to character n-grams.

A word seen in training scores by its log frequency in each language.  An
unseen word falls back to its longest character n-grams that are known, then to
shorter ones.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import read_table

#: Documents a language that are learnt from, at about this number.
SAMPLE_DOCS = 300

LONGEST_GRAM = 4
LETTERS = regex.compile(r"\p{L}+")
UNDETERMINED = "und"


def grams(word: str, n: int) -> list[str]:
    marked = f" {word} "
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Scores texts by language.

    ``table`` holds the log frequencies of all known words and n-grams, by row
    and language.  The scores of at most ``keep`` words are kept, which bounds
    memory and never changes a result.
    """

    def __init__(self, counts: dict[str, Counter], keep: int = 300_000):
        self.languages, self.keep = sorted(counts), keep
        self.rows: list[dict[str, int]] = []  # row of each entry: whole words, then n-grams from the longest
        tables, first = [], 0
        for n in [None, *range(LONGEST_GRAM, 0, -1)]:
            rows, scores = self._entries([self._parts(counts[k], n) for k in self.languages])
            self.rows.append({entry: first + row for entry, row in rows.items()})
            tables.append(scores)
            first += len(rows)
        self.table = np.concatenate([*tables, np.zeros((1, len(self.languages)))])  # last: nothing known
        self.known: dict[str, int] = {}  # words whose scores are kept

    @staticmethod
    def _parts(words: Counter, n: int | None) -> Counter:
        if n is None:
            return words
        found: Counter = Counter()
        for word, times in words.items():
            for gram in grams(word, n):
                found[gram] += times
        return found

    @staticmethod
    def _entries(counts: list[Counter]) -> tuple[dict[str, int], np.ndarray]:
        """Row of each entry, and log frequencies; entries absent from a language count as half a time."""
        entries = list(dict.fromkeys(chain.from_iterable(counts)))
        times = np.array([[found[e] for e in entries] for found in counts]).reshape(len(counts), len(entries)).T
        sizes = np.array([sum(found.values()) + 0.5 * len(entries) for found in counts])
        return {e: i for i, e in enumerate(entries)}, np.log((times + 0.5) / np.maximum(sizes, 1))

    def evidence(self, word: str) -> list[int]:
        """Rows whose mean is the word's score: its own, or those of its longest known n-grams."""
        words, *by_length = self.rows
        if (row := words.get(word)) is not None:
            return [row]
        for n, rows in zip(range(LONGEST_GRAM, 0, -1), by_length):
            if found := [row for row in map(rows.get, grams(word, n)) if row is not None]:
                return found
        return [-1]

    def _keep_scores(self, words: list[str]) -> None:
        evidence = list(map(self.evidence, words))
        sizes = np.fromiter(map(len, evidence), np.int64, len(words))
        sums = np.add.reduceat(self.table[list(chain.from_iterable(evidence))], np.cumsum(sizes) - sizes, axis=0)
        if not self.known:
            self.scores = np.empty((self.keep, len(self.languages)), np.float32)
        first = len(self.known)
        self.scores[first : first + len(words)] = sums / sizes[:, None]
        self.known.update(zip(words, range(first, first + len(words))))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability, or ``und`` and 0 for a text without letters."""
        words = LETTERS.findall((text or "").lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for start in range(0, len(words), self.keep):
            part = words[start : start + self.keep]
            rows = list(map(self.known.get, part))
            if None in rows:
                new = {word for word, row in zip(part, rows) if row is None}
                if len(self.known) + len(new) > self.keep:
                    self.known, new = {}, set(part)
                self._keep_scores(list(new))
                rows = list(map(self.known.get, part))
            total += self.scores[rows].sum(axis=0, dtype=np.float64)
        odds = np.exp(total - total.max())
        return self.languages[int(odds.argmax())], float(1 / odds.sum())


def learn(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """A model from (``key``, ``text``, ``lang``) rows.

    About ``sample_docs`` documents a language are learnt from, or all if there
    are fewer, chosen by a hash of ``key``.  The driver receives their word
    counts, whose number that sample bounds.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({})
    part = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_docs / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < part[F.col("lang")] * 1_000_000)
    words = chosen.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word"))
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, word, n in words.groupBy("lang", "word").count().toLocalIterator():
        counts[lang][word] = n
    return LanguageModel(counts)


def identify(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for a text column."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([sent.value(t) for t in batch], columns=["lang_pred", "score"])

    # So marked, Spark doesn't run it a second time for a filter on its result.
    return predicted.asNondeterministic()(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document.

    A third of the documents, by a checksum of their id, is held out: nothing
    is learnt from them, so they measure accuracy.  Null texts and those without
    a letter are ``und`` with a score of 0.  Where languages are equally likely,
    the first in the alphabet is returned.  Texts of any length are read whole.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn(docs.where(~held_out).select(F.col("doc_id").alias("key"), "text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), identify(spark, F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.*"
    )


def in_known_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``docs`` whose text is in one of their languages with a probability of ``least_score``.

    The model is learnt from the ``lang`` column of ``docs`` itself.  Texts
    without letters go.  ``lang`` is filled in where it was missing.  If no row
    has a language, there is nothing to learn from and all texts go.
    """
    model = learn(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    found = docs.select(*docs.columns, identify(docs.sparkSession, F.col("text"), model).alias("_found"))
    kept = found.where((F.col("_found.score") >= least_score) & (F.col("_found.lang_pred") != UNDETERMINED))
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(docs.columns)
