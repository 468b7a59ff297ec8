"""Exact quartiles, box-plot statistics and summary statistics, safe for hot groups.

Box plots use type-5 quantiles (position ``n*p + 0.5``, clamped to
``[1, n]``, linear interpolation between neighbours); summary statistics use
type 7 (position ``(n - 1)p + 1``), as pandas ``describe`` does.

No group is ever processed by a single task, so a device or address holding
a third of all readings costs no more than any other slice of the data:

1. readings are reduced to ``(group, value, count)`` by a partial
   (map-side) aggregate;
2. those rows are range-sorted by ``(group, value)``, which spreads a hot
   group over many partitions;
3. per ``(partition, group)`` totals -- at most one row per partition plus
   one per group -- give each slice the number of the group's values that
   come before it, so every distinct value gets its rank range ``[lo, hi]``
   and its group size ``n``;
4. the rows holding the ranks a quantile needs are filtered out (a few per
   group) and interpolated;
5. whiskers, outliers, counts and means are partial aggregates against the
   group's fences, joined back by group key.  Adaptive execution broadcasts
   the per-group table when its measured size is small and splits skewed
   partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.numeric import numeric
from telemetra.session import cut

QUARTILES = (0.25, 0.5, 0.75)
_ALL = "_all"


def _position(n: Column, p: float, kind: int) -> Column:
    if kind == 5:
        return F.least(F.greatest(n * p + 0.5, F.lit(1.0)), n.cast("double"))
    return (n - 1) * p + 1


def ranked_values(values: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct values of column ``v`` per group with ``_c`` (count), rank range ``_lo``..``_hi`` and ``_n``."""
    counted = values.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("_c"))
    # Written once: the slice totals and the rows both read the sorted table.
    ordered = cut(counted.orderBy(*keys, "v").withColumn("_pid", F.spark_partition_id()), "ranked")
    spans = ordered.groupBy("_pid", *keys).agg(F.sum("_c").alias("_span"))
    by_group = Window.partitionBy(*keys)
    earlier = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "_pid", *keys,
        F.coalesce(F.sum("_span").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_span").over(by_group).alias("_n"),
    )
    within = Window.partitionBy("_pid", *keys).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ordered.join(spans, ["_pid", *keys])
        .withColumn("_hi", F.col("_before") + F.sum("_c").over(within))
        .withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
        .drop("_pid", "_before")
    )


def quantiles(ranked: DataFrame, keys: list[str], probs, kind: int, names) -> DataFrame:
    """One row per group with the exact quantile of each probability, named by ``names``."""
    picks = []
    for i, p in enumerate(probs):
        h = _position(F.col("_n"), p, kind)
        holds = lambda rank: (F.col("_lo") <= rank) & (rank <= F.col("_hi"))
        picks.append(F.struct(F.lit(i).alias("_i"), h.alias("_h"), holds(F.floor(h)).alias("_low"), holds(F.ceil(h)).alias("_high")))
    # Only the few values that hold a needed rank leave the scan of the sorted table.
    per_prob = (
        ranked.select(*keys, "v", F.inline(F.filter(F.array(*picks), lambda q: q["_low"] | q["_high"])))
        .groupBy(*keys, "_i")
        .agg(
            F.first("_h").alias("_h"),
            F.max(F.when(F.col("_low"), F.col("v"))).alias("_v_low"),
            F.max(F.when(F.col("_high"), F.col("v"))).alias("_v_high"),
        )
        .withColumn("_value", F.col("_v_low") + (F.col("_h") - F.floor("_h")) * (F.col("_v_high") - F.col("_v_low")))
    )
    return per_prob.groupBy(*keys).agg(*[
        F.max(F.when(F.col("_i") == i, F.col("_value"))).alias(name) for i, name in enumerate(names)
    ])


def ranked_overall(values: DataFrame) -> DataFrame:
    """``ranked_values`` of column ``v`` over the whole table, for ``box_of_all`` and ``describe_values``."""
    return ranked_values(values.select("v", F.lit(0).alias(_ALL)), [_ALL])


def box_stats(ranked: DataFrame, keys: list[str]) -> DataFrame:
    """Box statistics per group from its ranked values.

    Columns: keys, readings, q1, median, q3, lower_whisker, upper_whisker,
    outliers, mean.
    """
    quarts = quantiles(ranked, keys, QUARTILES, 5, ("q1", "median", "q3"))
    if keys == [_ALL]:
        quarts = F.broadcast(quarts)  # one row
    iqr = F.col("q3") - F.col("q1")
    low_fence, high_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    counted = ranked.select(*keys, "v", "_c")
    return counted.join(quarts, keys).groupBy(*keys).agg(
        F.sum("_c").alias("readings"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= low_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= high_fence, F.col("v"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((F.col("v") < low_fence) | (F.col("v") > high_fence), F.col("_c"))), F.lit(0))
        .alias("outliers"),
        (F.sum(F.col("v") * F.col("_c")) / F.sum("_c")).alias("mean"),
    )


def box_by_group(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Box statistics of ``measure`` per non-null ``key`` (exact match, '' is a group)."""
    values = df.select(F.col(key), numeric(measure).alias("v")).where(
        F.col("v").isNotNull() & F.col(key).isNotNull()
    )
    return box_stats(ranked_values(values, [key]), [key]).drop("mean")


def numbers(df: DataFrame, measure: str) -> DataFrame:
    """The numeric values of ``measure`` as column ``v``."""
    return df.select(numeric(measure).alias("v")).where(F.col("v").isNotNull())


def box_overall(df: DataFrame, measure: str) -> DataFrame:
    """Box statistics and mean of ``measure`` over the whole table; one row always."""
    return box_of_all(ranked_overall(numbers(df, measure)))


def box_of_all(ranked: DataFrame) -> DataFrame:
    """``box_overall`` from values that ``ranked_overall`` has ranked."""
    one = ranked.sparkSession.range(1).select(F.lit(0).alias(_ALL))
    # Left join onto a single row keeps one row for empty input.
    joined = one.join(box_stats(ranked, [_ALL]), _ALL, "left")
    return joined.select(
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"), "mean",
    )


def box_outliers(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Readings outside their group's whiskers: id, grp, value.

    A reading is outside the whiskers exactly when it is beyond the fences
    (1.5 IQR from the quartiles), so only the per-group fences are joined back.
    """
    values = df.select("id", F.col(key).alias("grp"), numeric(measure).alias("v")).where(
        F.col("v").isNotNull() & F.col("grp").isNotNull()
    )
    quarts = quantiles(ranked_values(values.select("grp", "v"), ["grp"]), ["grp"], QUARTILES, 5, ("q1", "median", "q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = quarts.select("grp", (F.col("q1") - 1.5 * iqr).alias("_low"), (F.col("q3") + 1.5 * iqr).alias("_high"))
    return (
        values.join(fences, "grp")
        .where((F.col("v") < F.col("_low")) | (F.col("v") > F.col("_high")))
        .select("id", "grp", F.col("v").alias("value"))
    )


def describe_values(values: DataFrame, ranked: DataFrame) -> DataFrame:
    """count, mean, std (sample), min, q25, median, q75, max of column ``v``; one row always.

    ``ranked`` is ``ranked_overall`` of the same values.

    Quartiles are exact type-7 quantiles from the same rank machinery as the
    box plots, so no task holds all of the values.
    """
    moments = values.agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    ).withColumn(_ALL, F.lit(0))
    quarts = quantiles(ranked, [_ALL], QUARTILES, 7, ("q25", "median", "q75"))
    return moments.join(quarts, _ALL, "left").select(
        "count", "mean", "std", "min", "q25", "median", "q75", "max",
    )


def describe_measure(df: DataFrame, measure: str) -> DataFrame:
    values = numbers(df, measure)
    return describe_values(values, ranked_overall(values))
