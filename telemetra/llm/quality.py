"""Quality rules whose thresholds follow the data.

How many symbols, repeated lines or capitals are normal differs by language and
source.  Each share is summed up in a mergeable quantile sketch per language
and source; the sketches merge into one per language and one overall.  A
document is compared with the fence of its own group.  A few documents say
little about what is normal, so the smaller a group is, the more its fence leans
towards that of the next larger one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import cut, read_table

#: Shares that are judged, each with the smallest distance above the median that can count as unusual.
#: In a text of three lines, one repeated line is still usual.
SHARES = {"symbol_share": 0.05, "dup_line_share": 0.35, "capital_share": 0.25}

#: A fence lies this many times the distance from the median to the upper quartile above the median.
SPREADS = 6.0

#: The next larger group's weight in a fence halves with every so many documents.
HALVING = 20

#: A word is a run of characters other than blanks and the five ASCII control characters for white space.
SPACE = r"[\\x20\\x09-\\x0D]+"
REPEAT_WINDOW = 8


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more.

    Windows are compared by a 64-bit hash.  Only texts with an equal pair sort
    their windows; each repeated window then adds the words up to the next one.
    """
    size = F.lit(REPEAT_WINDOW)
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW)))
    windows = F.when(F.size(words) > size, windows)

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(rows: Column) -> Column:
            same = lambda i, j: F.get(rows, j)["h"].eqNullSafe(F.get(rows, i)["h"])
            return F.array_sort(
                F.transform(F.filter(F.transform(rows, lambda r, i: F.struct(r["i"].alias("at"), (same(i, i - 1) | same(i, i + 1)).alias("twice"))), lambda r: r["twice"]), lambda r: r["at"])
            )

        def count(at: Column) -> Column:
            return F.aggregate(
                at,
                F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
                lambda s, i: F.struct((s["n"] + F.least(size, i - s["last"])).alias("n"), i.alias("last")),
                lambda s: s["n"],
            )

        return once(once(placed, starts), count)

    return once(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def once(value: Column, use) -> Column:
    """``use(value)``, computing ``value`` once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a struct ``_measures`` of the counts and shares that the rules judge; null texts have no words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    taken = docs.select(
        *docs.columns,
        F.expr(f"filter(split(coalesce(`{text_column}`, ''), '{SPACE}'), w -> w <> '')").alias("_words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).alias("_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).alias("_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).alias("_capitals"),
        once(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("_lines"),
    )
    n_lines, least_one = F.col("_lines.all"), lambda c: F.greatest(F.lit(1), c)
    return taken.select(
        *docs.columns,
        F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.col("_chars").cast("long").alias("word_chars"),
            F.col("_symbols").cast("long").alias("n_symbols"),
            (n_lines - F.col("_lines.distinct")).cast("long").alias("n_dup_lines"),
            F.coalesce(_repeated_words(F.col("_words")), F.lit(0)).cast("long").alias("n_repeat_words"),
            (F.col("_symbols") / least_one(F.col("_chars"))).alias("symbol_share"),
            ((n_lines - F.col("_lines.distinct")) / least_one(n_lines)).alias("dup_line_share"),
            (F.col("_capitals") / least_one(F.col("_chars"))).alias("capital_share"),
        ).alias("_measures"),
    )


def fences(measured: DataFrame) -> DataFrame:
    """The highest normal value of each share, per (``lang``, ``source``).

    Sketches have a fixed size, so hot groups are combined before the shuffle
    and the groups above merge sketches instead of reading rows again.
    """
    sketches = cut(
        measured.groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(F.col(k)).alias(k) for k in SHARES)), "sketches"
    )

    def level(keys: list[str]) -> DataFrame:
        merged = sketches.groupBy(*keys).agg(*(F.kll_merge_agg_double(F.col(k)).alias(k) for k in SHARES))
        fence = lambda k, slack: F.expr(
            f"kll_sketch_get_quantile_double({k}, 0.5D)"
            f" + greatest({slack}D, {SPREADS}D * (kll_sketch_get_quantile_double({k}, 0.75D) - kll_sketch_get_quantile_double({k}, 0.5D)))"
        )
        n = F.expr(f"kll_sketch_get_n_double({next(iter(SHARES))})")
        return merged.select(*keys, n.alias("n"), F.struct(*(fence(k, slack).alias(k) for k, slack in SHARES.items())).alias("fence"))

    def leaning(n: Column, own: str, wide: str) -> Column:
        weight = F.pow(F.lit(0.5), n / HALVING)
        return F.struct(*(((1 - weight) * F.col(f"{own}.{k}") + weight * F.col(f"{wide}.{k}")).alias(k) for k in SHARES))

    own, by_language, overall = level(["lang", "source"]), level(["lang"]), level([])
    wide = by_language.crossJoin(overall.select(F.col("fence").alias("_all"))).select(  # one row
        F.col("lang").alias("_lang"), leaning(F.col("n"), "fence", "_all").alias("_wide")
    )
    return cut(
        own.join(wide, F.col("lang").eqNullSafe(F.col("_lang"))).select("lang", "source", leaning(F.col("n"), "fence", "_wide").alias("fence")),
        "fences",
    )


def judged(docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """``columns`` of every row of ``docs``, with ``_measures``, ``_base_failed`` and ``_kept``.

    ``_base_failed``: under 20 words, or over 30 % of the words in repeated
    windows.  Such documents never stay and don't shape the fences.  Others
    stay unless a share lies above the fence of their language and source.
    Null languages and sources are groups like others.  Texts of any length
    are measured whole, and an empty table gives no rows.

    Each row is written once, together with its measures, and then meets the
    small table of fences, so texts stay in the task that read them.
    """
    m = lambda name: F.col(f"_measures.{name}")
    failed = (m("n_words") < 20) | (100 * m("n_repeat_words") > 30 * m("n_words"))
    rows = cut(measured(docs).select(*columns, F.col("lang").alias("_lang"), F.col("source").alias("_source"), "_measures", failed.alias("_base_failed")), "measures")
    passed = rows.where(~F.col("_base_failed")).select(F.col("_lang").alias("lang"), F.col("_source").alias("source"), *(m(k).alias(k) for k in SHARES))
    limits = fences(passed).select(F.col("lang").alias("_of_lang"), F.col("source").alias("_of_source"), F.col("fence").alias("_fence"))
    within = reduce(lambda a, b: a & b, (m(k) <= F.col(f"_fence.{k}") for k in SHARES))
    same = F.col("_lang").eqNullSafe(F.col("_of_lang")) & F.col("_source").eqNullSafe(F.col("_of_source"))
    return rows.join(limits, same, "left").select(
        *columns, "_measures", "_base_failed", (~F.col("_base_failed") & F.coalesce(within, F.lit(False))).alias("_kept")
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep.

    Every row has its own verdict, also without a ``doc_id`` or where one id has
    several texts.
    """
    return judged(docs, tuple(docs.columns)).where("_kept").select(docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged(read_table(spark, data_dir, "documents")).select(
        "doc_id", *(f"_measures.{c}" for c in counts), F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"),
        *(f"_measures.{c}" for c in SHARES),
    )
