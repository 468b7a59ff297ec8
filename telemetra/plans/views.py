"""The operator and executive views, each as one table of figures.

A view is many small figures over the same rows.  Each is returned as rows
of ``(figure, series, x, value)``: ``figure`` names the chart or number,
``series`` the line, bar group or box, ``x`` the position on the axis (a
time, hour, date or statistic name, as text) and ``value`` the number.

The operator views work on the newest rows of a table.  That cut is
written once to the shared work folder and every figure reads it back, so
the distributed top-k runs once rather than once per figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.families import AIR_MEASURES
from telemetra.functions.timeparse import iso_text
from telemetra.operators import aggregates as agg
from telemetra.operators import distribution as dist
from telemetra.operators import reshape
from telemetra.operators.readings import NEWEST_ROWS, filter_time_range, latest_readings, measure_values, newest_first
from telemetra.operators.rolling import moving_mean
from telemetra.session import cut, read_table, use_utc

FIGURE_SCHEMA = "figure string, series string, x string, value double"


def _text(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def figure(df: DataFrame, name: str, series=None, x=None, value="value") -> DataFrame:
    """Rows of one figure in the common layout."""
    s = F.lit(None).cast("string") if series is None else _text(series).cast("string")
    xs = F.lit(None).cast("string") if x is None else _text(x)
    return df.select(
        F.lit(name).alias("figure"), s.alias("series"), xs.cast("string").alias("x"),
        _text(value).cast("double").alias("value"),
    )


def wide_figure(df: DataFrame, name: str, columns, series=None) -> DataFrame:
    """One figure row per listed column of a (usually one-row) result; x is the column name."""
    keep = [] if series is None else [_text(series).cast("string").alias("_series")]
    long = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        ["_series"] if keep else [], list(columns), "x", "value",
    )
    return figure(long, name, "_series" if keep else None, "x", "value")


def stack(parts) -> DataFrame:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def _time_text(c: str = "time") -> Column:
    return iso_text(F.col(c))


def newest_rows(spark: SparkSession, data_dir: str, table: str, n: int) -> DataFrame:
    """The newest ``n`` rows of a table, written once to the shared work folder and read back."""
    use_utc(spark)
    return cut(latest_readings(read_table(spark, data_dir, table), n), f"newest-{table}")


BOX_STATS = ("readings", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def operator_sound_view(spark: SparkSession, data_dir: str, n: int = NEWEST_ROWS) -> DataFrame:
    """Sound page: KPIs, loudest addresses, boxes, series, profiles, bands and heat map."""
    rows = newest_rows(spark, data_dir, "ws302_sonido", n)
    series = reshape.time_series(rows, "LAeq", "Address")
    return stack([
        wide_figure(agg.sound_kpis(rows), "kpis", ("mean_laeq", "max_laeq", "min_laeq", "readings")),
        figure(agg.mean_by_group(rows, "Address", "LAeq", "mean_laeq"), "mean_laeq_by_address",
               "Address", None, "mean_laeq"),
        wide_figure(dist.box_by_group(rows, "Address", "LAeq"), "box_laeq_by_address", BOX_STATS, "Address"),
        figure(series, "laeq_by_address", "series", _time_text(), "value"),
        figure(reshape.compare_measures(rows), "compare_measures", "variable", _time_text(), "value"),
        figure(agg.hourly_profile(rows, "LAeq"), "hourly_profile", None, "hour", "mean_value"),
        figure(agg.daily_mean(rows, "LAeq"), "daily_mean", None, "date", "mean_value"),
        wide_figure(agg.noise_band_share(rows), "noise_band_share", ("readings", "share"), "band"),
        figure(agg.weekday_hour_mean(rows, "LAeq"), "weekday_hour", "weekday", "hour", "mean_value"),
    ])


def operator_air_view(spark: SparkSession, data_dir: str, n: int = NEWEST_ROWS) -> DataFrame:
    """Air page: the four means, CO2 by device, temperature and humidity series."""
    rows = newest_rows(spark, data_dir, "em500_co2", n)
    return stack([
        wide_figure(agg.air_kpis(rows, with_count=True), "kpis",
                    tuple(f"mean_{m}" for m in AIR_MEASURES) + ("readings",)),
        figure(reshape.time_series(rows, "co2", "device_name"), "co2_by_device", "series", _time_text(), "value"),
        figure(reshape.time_series(rows, "temperature"), "temperature", None, _time_text(), "value"),
        figure(reshape.time_series(rows, "humidity"), "humidity", None, _time_text(), "value"),
    ])


def operator_distance_view(spark: SparkSession, data_dir: str, n: int = NEWEST_ROWS) -> DataFrame:
    """Buried-sensor page: KPIs, distance by device, status shares and boxes per device."""
    rows = newest_rows(spark, data_dir, "em310_soterrados", n)
    return stack([
        wide_figure(agg.distance_kpis(rows), "kpis", ("mean_distance", "max_distance", "readings")),
        figure(reshape.time_series(rows, "distance", "device_name"), "distance_by_device", "series",
               _time_text(), "value"),
        wide_figure(agg.status_share(rows), "status_share", ("readings", "share"), "status"),
        wide_figure(dist.box_by_group(rows, "device_name", "distance"), "box_distance_by_device", BOX_STATS,
                    "device_name"),
    ])


DESCRIBE_STATS = ("count", "mean", "std", "min", "q25", "median", "q75", "max")


def executive_view(spark: SparkSession, data_dir: str, table: str = "ws302_sonido", measure: str = "LAeq",
                   start=None, end=None) -> DataFrame:
    """One table, measure and date range: series, moving average, box, hourly profile, statistics.

    Runs over the whole table within the bounds (all rows without bounds).
    """
    use_utc(spark)
    rows = filter_time_range(read_table(spark, data_dir, table), start, end)
    # Written once: the series, the ranks and both kinds of quantiles read the numbers.
    values = cut(measure_values(rows, measure), "values")
    numbers = values.select(F.col("value").alias("v"))
    ranked = dist.ranked_overall(numbers)
    moving = moving_mean(values, "value", newest_first())
    return stack([
        figure(values, "series", None, _time_text(), "value"),
        figure(moving.where(F.col("moving_avg").isNotNull()), "moving_average", None, _time_text(), "moving_avg"),
        wide_figure(dist.box_of_all(ranked), "box", BOX_STATS + ("mean",)),
        figure(agg.hourly_profile(rows, measure), "hourly_profile", None, "hour", "mean_value"),
        wide_figure(dist.describe_values(numbers, ranked), "statistics", DESCRIBE_STATS),
    ])
