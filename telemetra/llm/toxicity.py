"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over all words of
the examples.  Most words say nothing about toxicity, so they weigh little; terms
that tell the two labels apart have their full weight.  Those may also be
beginnings of words, since compounds and inflected forms of an insult share its
stem.  An inverted index keeps, for each term and block of examples, the highest
weight; blocks whose bound can't beat the nearest examples found so far are
skipped.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import cut, read_table

#: Labelled rows of each class that are learnt from, at about this number.
SAMPLE_ROWS = 1500

#: Letters in a word's beginnings.
STEMS = (5, 6, 7)

#: Uses of a telling term in a text up to which each counts as a term of its own.
#: A cosine compares directions only and would not see a repeated use otherwise.
MOST_USES = 3

#: Least chi-square of a telling term against the label; chance alone hardly reaches it among a million terms.
LEAST_CHI2 = 30.0
LEAST_EXAMPLES = 5

#: Weight of all other words against that of telling terms.
OTHER_WORDS = 0.1

NEIGHBOURS = 15
BLOCK = 64
FREQUENT = 0.2  # share of the examples that have a frequent term
FIRST_BLOCKS = 2
THRESHOLD = 0.3

WORD = re.compile(r"[^\W\d_]+")


def terms(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if n < len(word))]


def word_counts(text: str | None) -> Counter:
    return Counter(WORD.findall(text.lower())) if text else Counter()


def sketch(words: Counter) -> list[int]:
    """Four minima over runs of three words; near-copies share one."""
    order = list(words)  # by first use
    runs = [" ".join(order[k : k + 3]) for k in range(max(1, len(order) - 2))]
    return [min(xxhash.xxh64_intdigest(run, seed) for run in runs) >> 1 for seed in range(4)]


def _spread(starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start to its end, one range after the other, each with the value of its range."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum()), np.repeat(values, sizes)


class BlockMaxIndex:
    """Finds the examples with the highest dot product, exactly.

    ``vectors`` are (terms, weights) arrays, with terms below ``n_terms`` and
    weights above 0.  The few terms that many examples have make up most of the
    postings; their weights form a matrix instead, which is multiplied at once.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int, block: int = BLOCK):
        self.n, self.blocks = len(vectors), -(-len(vectors) // block)
        examples = np.repeat(np.arange(self.n), [len(rows) for rows, _ in vectors])
        rows = np.concatenate([np.zeros(0, np.int64), *(rows for rows, _ in vectors)])
        weights = np.concatenate([np.zeros(0), *(weights for _, weights in vectors)])
        frequent = np.flatnonzero(np.bincount(rows, minlength=n_terms) > self.n * FREQUENT)
        self.line = np.full(n_terms, -1)  # of a frequent term in the matrix
        self.line[frequent] = np.arange(len(frequent))
        self.matrix = np.zeros((len(frequent), self.n))
        dense = self.line[rows] >= 0
        self.matrix[self.line[rows[dense]], examples[dense]] = weights[dense]
        self.first = np.arange(0, self.n, block)
        rows, examples, weights = rows[~dense], examples[~dense], weights[~dense]
        order = np.lexsort((examples, rows))
        rows, self.examples, self.weights = rows[order], examples[order], weights[order]
        # A run holds the examples of one block that have one term.
        self.starts = np.flatnonzero(np.diff(rows * self.blocks + self.examples // block, prepend=-1))
        self.ends = np.append(self.starts[1:], len(rows))
        self.block = self.examples[self.starts] // block
        self.highest = np.maximum.reduceat(self.weights, self.starts) if len(rows) else self.weights
        self.of_term = np.searchsorted(rows[self.starts], np.arange(n_terms + 1))

    def nearest(self, rows: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[float, int]]:
        """Up to ``k`` (product, example) pairs above 0, highest first, ties to the first example."""
        line = self.line[rows]
        dense = line >= 0
        frequent = np.zeros(len(self.matrix))
        frequent[line[dense]] = weights[dense]
        products, least = frequent @ self.matrix, 0.0
        rows, weights = rows[~dense], weights[~dense]
        runs, own = _spread(self.of_term[rows], self.of_term[rows + 1], weights)
        at = self.block[runs]
        bounds = np.maximum.reduceat(products, self.first) + np.bincount(at, own * self.highest[runs], self.blocks)
        order = np.argsort(-bounds, kind="stable")
        # The most promising blocks first; of the others only those that can still hold one of the nearest.
        for part in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            chosen = np.zeros(self.blocks, bool)
            chosen[part] = bounds[part] >= least - 1e-12  # sums may differ in their last digits
            use = chosen[at]
            places, times = _spread(self.starts[runs[use]], self.ends[runs[use]], own[use])
            products += np.bincount(self.examples[places], times * self.weights[places], self.n)
            if self.n > k:
                least = np.partition(products, -k)[-k]
        found = np.flatnonzero(products >= max(least, 1e-300))
        return [(float(products[i]), int(i)) for i in found[np.argsort(-products[found], kind="stable")[:k]]]


class ToxicityModel:
    """Scores texts by the labels of their nearest examples.

    ``rows`` are (example id, word counts, sketch, label); ``toxic_share`` is the
    share of label 1 among all labelled rows, so votes count for as many rows as
    an example stands for.
    """

    def __init__(self, rows: list[tuple[object, Counter, list[int], int]], toxic_share: float):
        examples = list({(frozenset(words.items()), label): (i, words, least, label) for i, words, least, label in reversed(rows) if words}.values())[::-1]
        idf = lambda n: math.log((1 + len(examples)) / (1 + n)) + 1
        self.telling = self._telling(examples, idf)
        self.beginnings = {term[: STEMS[0]] for term, _ in self.telling}
        found = Counter(word for _, words, *_ in examples for word in words)
        self.words = {word: k for k, word in enumerate(found, len(self.telling))}
        self.idf = np.array([*(weight for weight in self.telling.values()), *(OTHER_WORDS * idf(n) for n in found.values())])
        self.telling = {term: k for k, term in enumerate(self.telling)}
        # Similar examples share a block, which keeps the bounds of the others low: those with one telling term, or else of one language.
        matched = [(i, *self.vector(words), label) for i, words, _, label in examples]
        matched.sort(key=lambda x: (min(x[1][x[2].argmax()], len(self.telling)), x[1][self.idf[x[1]].argmin()]))
        self.index = BlockMaxIndex([(rows, weights) for _, rows, weights, _ in matched], len(self.idf))
        sizes = Counter(label for *_, label in examples)
        stands_for = {1: toxic_share / max(1, sizes[1]), 0: (1 - toxic_share) / max(1, sizes[0])}
        self.examples = [(i, label, stands_for[label]) for i, *_, label in matched]
        silent = Counter(label for _, rows, _, label in matched if rows.min() >= len(self.telling))
        left = {label: silent[label] * stands_for[label] for label in (0, 1)}
        self.unmatched = left[1] / (left[0] + left[1]) if left[0] + left[1] else toxic_share

    def _telling(self, examples: list, idf) -> dict[tuple[str, int], float]:
        """Weights of the terms that are signs of toxicity, each with its number of uses.

        A group of near-copies counts once, or any of their words would look telling.
        """
        seen: set = set()
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}
        sizes: Counter = Counter()
        for _, words, least, label in examples:
            own = set(enumerate(least))
            if not own & seen:
                sizes[label] += 1
                uses: Counter = Counter()
                for word, n in words.items():
                    for term in terms(word):
                        uses[term] += n
                found[label].update((term, k) for term, n in uses.items() for k in range(1, min(n, MOST_USES) + 1))
            seen |= own
        return {
            t: idf(n + found[0][t]) for t, n in found[1].items()
            if n >= LEAST_EXAMPLES and self._chi2(n, sizes[1], found[0][t], sizes[0]) >= LEAST_CHI2
        }

    @staticmethod
    def _chi2(a: int, n: int, b: int, m: int) -> float:
        """Of a word in ``a`` of ``n`` toxic and ``b`` of ``m`` other texts, 0 where it is no sign of toxicity."""
        total, with_word = n + m, a + b
        if not m or a * m <= b * n:
            return 0.0
        return total * (a * m - b * n) ** 2 / (n * m * with_word * max(1, total - with_word))

    def vector(self, words: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of a text's unit vector; empty if no example has any of its words."""
        uses: Counter = Counter()
        for word in words:
            if word[: STEMS[0]] in self.beginnings:
                for term in terms(word):
                    uses[term] += words[word]
        telling = [row for term, n in uses.items() for k in range(1, min(n, MOST_USES) + 1) if (row := self.telling.get((term, k))) is not None]
        others = [(row, n) for row, n in zip(map(self.words.get, words), words.values()) if row is not None]
        rows = np.array(telling + [row for row, _ in others], np.int64)
        weights = self.idf[rows] * (1 + np.log(np.array([1] * len(telling) + [n for _, n in others], float)))
        return rows, weights / max(math.sqrt(weights @ weights), 1e-300)

    def __call__(self, text: str | None) -> tuple[float, list[object]]:
        """Probability that the text is toxic, and the ids of the examples behind it.

        The nearest examples vote by similarity.  One more vote, for the share
        of toxic texts among those without telling terms, keeps few or distant
        examples from giving certainty; it alone scores texts without a word that
        an example has.
        """
        rows, weights = self.vector(word_counts(text)) if self.examples else ((), ())
        near = self.index.nearest(rows, weights, NEIGHBOURS) if len(rows) else []
        one_vote = sum(self.examples[i][2] for _, i in near) / max(1, len(near))
        votes = [(similarity * self.examples[i][2], self.examples[i][1]) for similarity, i in near] + [(one_vote or 1.0, self.unmatched)]
        return sum(v * label for v, label in votes) / sum(v for v, _ in votes), [self.examples[i][0] for _, i in near]


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    About ``sample_rows`` labels of each class are learnt from, or all if there
    are fewer, chosen by a hash of the id.  They are chosen before the join, so
    texts of other documents stay where they are, and the driver receives word
    counts instead of texts.
    """
    labels = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = [min(1.0, sample_rows / max(1, sizes.get(label, 0))) for label in (0, 1)]
    part = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])
    chosen = cut(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000), "examples")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [word_counts(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "toxic": batch["toxic"], "words": [list(w) for w in found],
                "times": [list(w.values()) for w in found], "least": [sketch(w) for w in found],
            })

    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    examples = rows.mapInPandas(counted, f"doc_id {kind}, toxic int, words array<string>, times array<int>, least array<long>")
    found = [(r["doc_id"], Counter(dict(zip(r["words"], r["times"]))), r["least"], r["toxic"]) for r in examples.toLocalIterator()]
    found.sort(key=lambda x: (x[0], x[2], x[3]))
    return ToxicityModel(found, sizes.get(1, 0) / max(1, sum(sizes.values())))


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` and ``evidence`` (ids of the nearest examples) for a text column."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, evidence array<long>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([sent.value(t) for t in batch], columns=["score", "evidence"])

    return scored(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of them, by a checksum of their id, is held out from learning.

    Null and empty texts, and texts without a word that an example has, get the
    share of toxic texts among those without telling terms, and no evidence.
    Texts of any length are read whole, rows with the same id are scored one by
    one, and an empty table gives no rows.  Without labels all scores are 0.
    """
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, F.col("text"), model).alias("t"))
    return found.select("doc_id", "held_out", "t.score", (F.col("t.score") >= THRESHOLD).cast("int").alias("predicted"), "t.evidence")
