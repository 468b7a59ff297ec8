"""How good readings are: missing and unreadable values, drifting sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.numeric import numeric
from telemetra.functions.validity import is_valid
from telemetra.operators.distribution import quantiles, ranked_values


def measure_quality(df: DataFrame, source: str, measures) -> DataFrame:
    """Per source and measure: rows, missing, unreadable and good values, and the time of the last good one.

    All measures are counted in one pass, then laid out one row each.
    """
    sums = [F.count(F.lit(1)).alias("rows")]
    for i, m in enumerate(measures):
        good = numeric(m).isNotNull()
        sums += [F.count_if(~is_valid(m)).alias(f"missing{i}"), F.count_if(good).alias(f"good{i}"),
                 F.max(F.when(good, F.col("time"))).alias(f"last{i}")]
    wide = df.groupBy(F.col(source).alias("source")).agg(*sums)
    unreadable = lambda i: F.col("rows") - F.col(f"missing{i}") - F.col(f"good{i}")
    return wide.select("source", F.inline(F.array(*(
        F.struct(
            F.lit(m).alias("measure"), "rows", F.col(f"missing{i}").alias("missing"), unreadable(i).alias("unreadable"),
            F.col(f"good{i}").alias("good"), ((F.col("rows") - F.col(f"good{i}")) / F.col("rows")).alias("bad_share"),
            F.col(f"last{i}").alias("last_good_time"),
        ) for i, m in enumerate(measures)
    ))))


def daily_offsets(df: DataFrame, source: str, measures, least_sources: int = 3) -> DataFrame:
    """How far each source reads from the others: per measure and day, the median of its hourly deviations.

    A source's value for an hour is the median of its readings.  Its deviation
    is that value minus the median of all sources' values, in hours in which at
    least ``least_sources`` have one.  ``df`` holds ``time`` and ``source``, not
    null.

    The readings of one source and hour are few, so Spark's own median takes
    them.  The sources of one hour can be many; their median comes from ranks
    over range-sorted values.
    """
    hour = F.date_trunc("hour", "time").alias("hour")
    wide = df.groupBy(F.col(source).alias("source"), hour).agg(*(F.median(numeric(m)).alias(m) for m in measures))
    values = wide.select("source", "hour", F.inline(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in measures)))).where("v IS NOT NULL")
    ranked = ranked_values(values.select("measure", "hour", "v"), ["measure", "hour"])
    middle = quantiles(ranked.where(F.col("_n") >= least_sources), ["measure", "hour"], (0.5,), 7, ("middle",))
    return (
        values.join(middle, ["measure", "hour"])
        .groupBy("source", "measure", F.to_date("hour").alias("date"))
        .agg(F.count(F.lit(1)).alias("hours"), F.round(F.median(F.col("v") - F.col("middle")), 6).alias("offset"))
    )
