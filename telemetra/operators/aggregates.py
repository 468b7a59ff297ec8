"""Headline figures, rankings, profiles and shares over stored readings.

All means are arithmetic (decibels included) and skip rows whose measure is
not a number.  Global aggregates always return their one row, also for empty
input.  Shares divide by a scalar subquery of the total, so no join or
single-task window is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.families import AIR_MEASURES
from telemetra.functions.bands import noise_band
from telemetra.functions.calendar import hour_of_day, weekday_monday0
from telemetra.functions.numeric import numeric


def sound_kpis(df: DataFrame, measure: str = "LAeq") -> DataFrame:
    v = numeric(measure)
    return df.select(v.alias("v")).agg(
        F.avg("v").alias("mean_laeq"), F.max("v").alias("max_laeq"),
        F.min("v").alias("min_laeq"), F.count("v").alias("readings"),
    )


def air_kpis(df: DataFrame, with_count: bool = False) -> DataFrame:
    """Mean of each air measure; 0 when a measure has no numeric value."""
    aggs = [F.coalesce(F.avg(numeric(m)), F.lit(0.0)).alias(f"mean_{m}") for m in AIR_MEASURES]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("readings"))
    return df.agg(*aggs)


def distance_kpis(df: DataFrame) -> DataFrame:
    """Mean and maximum distance (0 when none) and the count of all rows."""
    v = numeric("distance")
    return df.agg(
        F.coalesce(F.avg(v), F.lit(0.0)).alias("mean_distance"),
        F.coalesce(F.max(v), F.lit(0.0)).alias("max_distance"),
        F.count(F.lit(1)).alias("readings"),
    )


def time_coverage(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
    )


def mean_by_group(df: DataFrame, key: str, measure: str, mean_name: str = "mean_value") -> DataFrame:
    """Mean of ``measure`` per non-null ``key`` (exact match, '' is a group), highest first."""
    return (
        df.select(F.col(key), numeric(measure).alias("v"))
        .where(F.col("v").isNotNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg("v").alias(mean_name), F.count(F.lit(1)).alias("readings"))
        .orderBy(F.desc(mean_name))
    )


def noise_bands(df: DataFrame, measure: str = "LAeq") -> DataFrame:
    """id, numeric level and band for every row with a numeric level."""
    return (
        df.select("id", numeric(measure).alias("laeq"))
        .where(F.col("laeq").isNotNull())
        .withColumn("band", noise_band("laeq"))
    )


def share_of(counts: DataFrame, count_col: str = "readings") -> DataFrame:
    """Add ``share`` = count / total count, with the total as a scalar subquery."""
    total = counts.agg(F.sum(count_col))
    return counts.withColumn("share", F.col(count_col) / total.scalar())


def noise_band_share(df: DataFrame, measure: str = "LAeq") -> DataFrame:
    counts = (
        df.select(noise_band(numeric(measure)).alias("band"))
        .where(F.col("band").isNotNull())
        .groupBy("band").agg(F.count(F.lit(1)).alias("readings"))
    )
    return share_of(counts)


def status_share(df: DataFrame, key: str = "status") -> DataFrame:
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key).agg(F.count(F.lit(1)).alias("readings"))
    )
    return share_of(counts)


def _kept(df: DataFrame, measure: str) -> DataFrame:
    return df.select("time", numeric(measure).alias("v")).where(
        F.col("time").isNotNull() & F.col("v").isNotNull()
    )


def hourly_profile(df: DataFrame, measure: str) -> DataFrame:
    return (
        _kept(df, measure).groupBy(hour_of_day("time").alias("hour"))
        .agg(F.avg("v").alias("mean_value"), F.count(F.lit(1)).alias("readings"))
    )


def daily_mean(df: DataFrame, measure: str) -> DataFrame:
    return (
        _kept(df, measure).groupBy(F.to_date("time").alias("date"))
        .agg(F.avg("v").alias("mean_value"), F.count(F.lit(1)).alias("readings"))
    )


def weekday_hour_mean(df: DataFrame, measure: str) -> DataFrame:
    return (
        _kept(df, measure)
        .groupBy(weekday_monday0("time").alias("weekday"), hour_of_day("time").alias("hour"))
        .agg(F.avg("v").alias("mean_value"), F.count(F.lit(1)).alias("readings"))
    )


# Weekday column names of the heat-map grid, Monday first.
WEEKDAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")


def weekday_hour_grid(df: DataFrame, measure: str) -> DataFrame:
    """The 24 x 7 heat map: one row per hour, one column per weekday, null where empty.

    The 168 cells are a conditional aggregate over the (at most 168) weekday
    and hour means, so the grid needs neither a pivot pass nor a join.
    """
    means = weekday_hour_mean(df, measure)
    hours = df.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    cells = [
        F.max(F.when(F.col("weekday") == i, F.col("mean_value"))).alias(name)
        for i, name in enumerate(WEEKDAY_NAMES)
    ]
    per_hour = means.groupBy("hour").agg(*cells)
    return hours.join(per_hour, "hour", "left").orderBy("hour")
