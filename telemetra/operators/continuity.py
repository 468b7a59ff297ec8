"""What happens between successive readings of a source: silences, episodes, alarms and hourly series.

A window over all readings of one source would put a source that sends a third
of all data on one task.  So time is cut into slices.  Whatever lies within a
slice is settled per source and slice; only the edges of slices are compared
with each other.  Their number depends on the length of the history, not on how
often a source reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = dt.timedelta(hours=1)


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _slice(time: str, width: dt.timedelta) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(_micros(width))).alias("_slice")


def _between(start: str | Column, end: str | Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def silences(events: DataFrame, keys: list[str], limit: dt.timedelta) -> DataFrame:
    """Pauses longer than ``limit`` between successive event times of each source.

    ``events`` holds ``keys`` and ``time``, neither null.  Returns ``keys``,
    ``silent_from``, ``silent_until`` and ``hours``.  A source that has been
    silent for longer than ``limit`` at the newest time of all sources has one
    more row, with a null ``silent_until`` and the hours up to that time.

    Two times in a slice as wide as ``limit`` are never further apart than
    that.  So pauses only lie between slices, and their first and last times
    are all that has to be compared.
    """
    spans = events.groupBy(*keys, _slice("time", limit)).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    following = F.lead("first").over(Window.partitionBy(*keys).orderBy("_slice"))
    pause = _between("last", F.coalesce("silent_until", "_newest"))
    return (
        spans.withColumns({"silent_until": following, "_newest": events.agg(F.max("time")).scalar()})
        .where(pause > _micros(limit))
        .select(*keys, F.col("last").alias("silent_from"), "silent_until", (pause / _micros(HOUR)).alias("hours"))
    )


def episodes(levels: DataFrame, key: str, least: float, gap: dt.timedelta = HOUR,
             width: dt.timedelta = 6 * HOUR) -> DataFrame:
    """Longest series of successive levels of at least ``least``, at most ``gap`` apart.

    ``levels`` holds ``key``, ``time`` and ``level``, none null; of several
    levels at one time the highest counts.  Returns ``key``, ``start_time``,
    ``end_time``, ``readings``, ``mean_level``, ``peak_level`` and the earliest
    ``peak_time``.

    Series are found within slices of ``width``.  One that reaches the edge of
    its slice is then joined to the one across that edge.  No slice is narrower
    than ``gap``, so there is never a whole slice between the two.
    """
    moments = levels.groupBy(key, "time").agg(F.max("level").alias("level"))
    here = Window.partitionBy(key, "_slice").orderBy("time")
    loud = F.col("level") >= least
    goes_on = F.lag(loud, 1, False).over(here) & (_between(F.lag("time").over(here), "time") <= _micros(gap))
    marked = moments.withColumn("_slice", _slice("time", max(gap, width))).withColumns({
        "_starts": loud & ~F.coalesce(goes_on, F.lit(False)),
        "_first": F.lag("time").over(here).isNull(),
        "_last": F.lead("time").over(here).isNull(),
    })
    parts = (
        marked.withColumn("_run", F.sum(F.col("_starts").cast("long")).over(here)).where(loud)
        .groupBy(key, "_slice", "_run").agg(
            F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("n"),
            F.sum("level").alias("total"), F.min(F.struct((-F.col("level")).alias("minus"), "time")).alias("peak"),
            F.bool_or("_first").alias("_first"), F.bool_or("_last").alias("_last"),
        )
        # A series that reaches no edge is complete and stays by itself.
        .withColumn("_alone", F.when(~F.col("_first") & ~F.col("_last"), F.struct("_slice", "_run")))
    )
    across = Window.partitionBy(key, "_alone").orderBy("start_time")
    joined = F.col("_first") & F.lag("_last").over(across) & (_between(F.lag("end_time").over(across), "start_time") <= _micros(gap))
    return (
        parts.withColumn("_new", (~F.coalesce(joined, F.lit(False))).cast("long"))
        .withColumn("_episode", F.sum("_new").over(across))
        .groupBy(key, "_alone", "_episode").agg(
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
            F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("mean_level"), F.min("peak").alias("peak"),
        )
        .select(key, "start_time", "end_time", "readings", "mean_level",
                (-F.col("peak.minus")).alias("peak_level"), F.col("peak.time").alias("peak_time"))
    )


def alarms(levels: DataFrame, key: str, raise_at: float, clear_below: float, width: dt.timedelta = 6 * HOUR) -> DataFrame:
    """Alarms that a level of ``raise_at`` raises and only one under ``clear_below`` clears.

    Levels between the two change nothing, so a value that swings around one
    limit doesn't raise an alarm again and again.  ``levels`` holds ``key``,
    ``time`` and ``level``, none null; of several levels at one time the highest
    counts.  Returns ``key``, ``raised_at``, ``cleared_at`` (null while the
    alarm lasts), ``hours``, ``peak_level`` and the earliest ``peak_time``.

    Within a slice of ``width``, each clearing level ends a part.  The last part
    of a slice may go on in the next; only it and the first are compared across
    slices.
    """
    moments = levels.groupBy(key, "time").agg(F.max("level").alias("level"))
    clears = F.col("level") < clear_below
    here = Window.partitionBy(key, "_slice").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        moments.where((F.col("level") >= raise_at) | clears).withColumn("_slice", _slice("time", width))
        .withColumn("_part", F.coalesce(F.sum(clears.cast("long")).over(here), F.lit(0)))
        .groupBy(key, "_slice", "_part").agg(
            F.min(F.when(~clears, F.col("time"))).alias("raised_at"), F.min(F.when(clears, F.col("time"))).alias("cleared_at"),
            F.min(F.when(~clears, F.struct((-F.col("level")).alias("minus"), "time"))).alias("peak"),
        )
        .where(F.col("raised_at").isNotNull() | (F.col("_part") == 0))
        # A part that neither begins nor ends its slice is complete and stays by itself.
        .withColumn("_alone", F.when((F.col("_part") > 0) & F.col("cleared_at").isNotNull(), F.struct("_slice", "_part")))
    )
    across = Window.partitionBy(key, "_alone").orderBy("_slice", "_part")
    return (
        parts.withColumn("_new", (~F.lag(F.col("cleared_at").isNull(), 1, False).over(across)).cast("long"))
        .withColumn("_alarm", F.sum("_new").over(across))
        .groupBy(key, "_alone", "_alarm").agg(
            F.min("raised_at").alias("raised_at"), F.max("cleared_at").alias("cleared_at"), F.min("peak").alias("peak"))
        .where(F.col("raised_at").isNotNull())
        .select(key, "raised_at", "cleared_at", (_between("raised_at", "cleared_at") / _micros(HOUR)).alias("hours"),
                (-F.col("peak.minus")).alias("peak_level"), F.col("peak.time").alias("peak_time"))
    )


def fill_hours(hourly: DataFrame, keys: list[str], longest: int) -> DataFrame:
    """``hourly`` (``keys``, ``hour``, ``value``, ``readings``) with gaps of up to ``longest`` hours filled.

    Missing hours lie on the straight line between the hours around them and
    have 0 readings.  Longer gaps stay open.
    """
    order = Window.partitionBy(*keys).orderBy("hour")
    missing = (_between("hour", F.lead("hour").over(order)) / _micros(HOUR)).cast("int") - 1
    spaced = hourly.select(*keys, "hour", "value", "readings", missing.alias("_missing"), F.lead("value").over(order).alias("_next"))
    steps = F.when(F.col("_missing").between(1, longest), F.col("_missing")).otherwise(0)
    return spaced.withColumn("_step", F.explode(F.sequence(F.lit(0), steps))).select(
        *keys,
        F.timestamp_micros(F.unix_micros("hour") + F.col("_step") * F.lit(_micros(HOUR))).alias("hour"),
        F.when(F.col("_step") == 0, F.col("value"))
        .otherwise(F.col("value") + (F.col("_next") - F.col("value")) * F.col("_step") / (F.col("_missing") + 1)).alias("value"),
        F.when(F.col("_step") == 0, F.col("readings")).otherwise(0).cast("long").alias("readings"),
    )
