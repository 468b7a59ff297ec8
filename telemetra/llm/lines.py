"""Removing lines that many documents share, with levelled sorted runs of line hashes.

Menus, notices and other passages repeat over a corpus.  What is known of every
line lies in sorted runs: its hash, how many documents hold it, and the last of
them.  Documents come in batches.  A batch's lines are merge-anti-joined with
the runs, so that lines already known to be shared take no more room, and the
others are added as a run of the batch's own.  Two runs of one level are
compacted into one of the next, so few runs stay to be read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.quality import once
from telemetra.session import cut, read_table

#: A line counts as shared from this many documents on; shorter lines never do.
LEAST_DOCUMENTS = 3
LEAST_CHARS = 20

#: Batches that a table is added in.
BATCHES = 4

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENDS = " \t\n\x0b\x0c\r"


class LineRuns:
    """Sorted runs of (``line``, ``docs``, ``last``), at most one per level.

    ``docs`` counts the documents of the run that hold the line, and ``last`` is
    the largest of their ids.  Runs are tables bucketed and sorted by ``line``:
    merging them, or joining a batch with them, moves none of their rows.  After
    n batches there are at most log2(n) + 1 runs, and no row was rewritten more
    often than that.
    """

    def __init__(self, least_documents: int = LEAST_DOCUMENTS):
        self.least, self.levels = least_documents, {}

    def add(self, batch: DataFrame) -> None:
        """Add the lines of new documents, as (``line``, ``docs``, ``last``) with distinct lines."""
        for run in self.levels.values():
            batch = batch.join(self._decided(run), (batch["line"] == F.col("_line")) & (batch["last"] <= F.col("_last")), "left_anti")
        run, level = cut(batch, "lines", bucket_by="line"), 0
        while level in self.levels:
            run, level = cut(self._merged(self.levels.pop(level), run), "lines", bucket_by="line"), level + 1
        self.levels[level] = run

    def shared(self) -> DataFrame:
        """(``line``, ``last``) of every line that enough documents hold, over all runs."""
        runs = [self.levels[k] for k in sorted(self.levels)]
        return reduce(self._merged, runs).where(F.col("docs") >= self.least).select("line", "last")

    def _decided(self, run: DataFrame) -> DataFrame:
        """Lines known to be shared: documents up to ``_last`` can't change anything about them."""
        return run.where(F.col("docs") >= self.least).select(F.col("line").alias("_line"), F.col("last").alias("_last"))

    @staticmethod
    def _merged(a: DataFrame, b: DataFrame) -> DataFrame:
        a, b = a.alias("a"), b.alias("b")
        docs = F.coalesce("a.docs", F.lit(0)) + F.coalesce("b.docs", F.lit(0))
        return a.join(b, F.col("a.line") == F.col("b.line"), "full").select(
            F.coalesce("a.line", "b.line").alias("line"), docs.alias("docs"), F.greatest("a.last", "b.last").alias("last")
        )


def _places(text: Column, least_chars: int) -> Column:
    """(``line``, ``at``, ``again``) of each long enough line: its hash, its place, and whether an earlier place has it too.

    White space at the ends and the case of A to Z don't matter.  Places are
    sorted by hash, so that equal lines of one text stand together.
    """
    stripped = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line, i: F.struct(F.trim(line, F.lit(ENDS)).alias("key"), i.alias("at")))
    long = F.filter(stripped, lambda s: F.length(s["key"]) >= least_chars)
    hashed = F.transform(long, lambda s: F.struct(F.unhex(F.md5(F.translate(s["key"], CAPITALS, CAPITALS.lower()))).alias("line"), s["at"].alias("at")))
    return once(
        F.sort_array(hashed),
        lambda rows: F.transform(rows, lambda r, i: F.struct(r["line"].alias("line"), r["at"].alias("at"), F.get(rows, i - 1)["line"].eqNullSafe(r["line"]).alias("again"))),
    )


def without_shared_lines(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS, batches: int = BATCHES
) -> DataFrame:
    """``docs`` with a struct ``_lines``: the ``text`` without shared lines, ``n_lines`` before and ``n_dropped``.

    A line of ``least_chars`` code points or more, found in ``least_documents``
    documents or more, stays only in the one with the largest ``doc_id``.  Null
    and empty texts are one empty line.  Every row counts as a document; where
    several have the largest id, all keep the line, and so do rows without an
    id.  Texts of any length are read whole and an empty table gives no rows.

    Only hashes and places are joined and sorted, counted per task first, so a
    line that a third of all documents share costs no task more than others.
    Which lines a document loses then meets its text by id.  That moves each text
    once, at every size: the list grows with the table, so it isn't sent to all
    tasks even where it would still fit.
    """
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    found = docs.select("doc_id", spread.alias("batch"), F.explode(_places(F.col("text"), least_chars)).alias("p"))
    places = cut(found.select("doc_id", "batch", "p.*"), "places", partition_by="batch")
    runs = LineRuns(least_documents)
    for batch in range(batches):
        own = places.where(F.col("batch") == batch)
        runs.add(own.groupBy("line").agg(F.count_if(~F.col("again")).alias("docs"), F.max("doc_id").alias("last")))
    shared = cut(runs.shared(), "shared", bucket_by="line")
    lost = places.join(shared, "line").where(F.col("doc_id") < F.col("last"))
    dropped = cut(lost.groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set("at").alias("_dropped")), "dropped")

    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    left = lambda all_lines: F.array_join(
        F.transform(F.sort_array(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "_dropped")), lambda i: F.get(all_lines, i)), "\n"
    )
    kept = once(
        lines,
        lambda x: F.struct(
            F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).when(F.size("_dropped") == F.size(x), "").otherwise(left(x)).alias("text"),
            F.size(x).cast("long").alias("n_lines"),
            F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        ),
    )
    return docs.join(dropped.hint("merge"), docs["doc_id"] == dropped["_doc_id"], "left").select(*(docs[c] for c in docs.columns), kept.alias("_lines"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of what stays."""
    found = without_shared_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "_lines.n_lines", "_lines.n_dropped", F.sha2("_lines.text", 256).alias("kept_sha256"))
