"""Selections over stored readings: newest rows, time ranges, numeric measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.numeric import numeric
from telemetra.functions.timeparse import moment

NEWEST_ROWS = 10_000


def newest_first(time_col: str = "time", id_col: str = "id"):
    """Sort keys for newest-first order: time descending (nulls last), then id."""
    return [F.desc_nulls_last(time_col), F.desc(id_col)]


def newest_cutoff(df: DataFrame, n: int, time_col: str = "time"):
    """Start of the newest hour at which at least ``n`` timed rows are reached, in epoch microseconds, or None.

    One pass over the time column alone builds an hourly histogram (its size
    is bounded by the hours in the history, not by the data), and the running
    count from the newest hour finds the cutoff.
    """
    hours = df.where(F.col(time_col).isNotNull()).groupBy(F.date_trunc("hour", F.col(time_col)).alias("_h")) \
        .agg(F.count(F.lit(1)).alias("_c"))
    newer = Window.orderBy(F.desc("_h")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.withColumn("_cum", F.sum("_c").over(newer)).where(F.col("_cum") >= n).agg(F.unix_micros(F.max("_h"))).first()[0]


def latest_readings(df: DataFrame, n: int = NEWEST_ROWS) -> DataFrame:
    """The newest ``n`` rows, before any cleaning.

    Rows older than the hour where the newest ``n`` are complete cannot be
    among them, so they are filtered out first (the literal cutoff reaches
    the Parquet scan) and the top-k only sees the rows from that hour on.
    Null times sort last, so they matter only when fewer than ``n`` rows
    have a time.
    """
    cutoff = newest_cutoff(df, n)
    if cutoff is not None:
        df = df.where(F.col("time") >= F.timestamp_micros(F.lit(cutoff)))
    return df.orderBy(*newest_first()).limit(n)


def filter_time_range(df: DataFrame, start=None, end=None, time_col: str = "time") -> DataFrame:
    """Rows with ``start <= time <= end``; null times drop out.

    A date bound means midnight at its start, so an end date keeps only the
    first instant of that day.  A missing bound is open, which is the same as
    defaulting it to the data's minimum or maximum time.
    """
    t = F.col(time_col)
    cond = t.isNotNull()
    if start is not None:
        cond = cond & (t >= moment(start))
    if end is not None:
        cond = cond & (t <= moment(end))
    return df.where(cond)


def measure_values(df: DataFrame, measure: str, keep=("id", "time")) -> DataFrame:
    """id, time and the numeric value of ``measure``, for rows that hold a number."""
    return (
        df.select(*keep, numeric(measure).alias("value"))
        .where(F.col("value").isNotNull())
    )


def preview_readings(df: DataFrame, columns=("id", "time", "device_name", "distance", "status"), n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest id, a few columns only."""
    return df.select(*columns).orderBy("id").limit(n)
