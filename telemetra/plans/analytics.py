"""Figures over the stored family tables.

Each job reads one or more stored tables from ``data_dir`` and returns a
lazy DataFrame; no readings are collected.  Table and measure are parameters with
the defaults the dashboards use.  The ``recent_*`` jobs first take the
newest rows (a distributed top-k) exactly as the operator view does; all
others run over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.families import AIR_MEASURES
from telemetra.functions.calendar import calendar_parts as _calendar_parts
from telemetra.functions.numeric import numeric
from telemetra.functions.validity import is_valid
from telemetra.operators import aggregates as agg
from telemetra.operators import distribution as dist
from telemetra.operators import reshape
from telemetra.operators.readings import NEWEST_ROWS
from telemetra.operators.readings import filter_time_range as _filter_time_range
from telemetra.operators.readings import latest_readings as _latest
from telemetra.operators.readings import measure_values as _measure_values
from telemetra.operators.readings import newest_first
from telemetra.operators.readings import preview_readings as _preview
from telemetra.operators.rolling import moving_mean
from telemetra.session import read_table, use_utc
from telemetra.sources.tables import ALL_TABLES
from telemetra.sources.tables import read_readings as _read_readings

FAMILY_TABLES = ("em310_soterrados", "em500_co2", "ws302_sonido")


def _table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, table)


# --- headline figures -------------------------------------------------------

def sound_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and minimum LAeq and the number of numeric readings."""
    return agg.sound_kpis(_table(spark, data_dir, "ws302_sonido"))


def air_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each air measure over all stored air readings (0 when none is numeric)."""
    return agg.air_kpis(_table(spark, data_dir, "em500_co2"))


def distance_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum distance over numeric rows, and the count of all rows."""
    return agg.distance_kpis(_table(spark, data_dir, "em310_soterrados"))


def time_coverage(spark: SparkSession, data_dir: str, table: str = "ws302_sonido") -> DataFrame:
    """Row count and first and last event time of a stored table."""
    return agg.time_coverage(_table(spark, data_dir, table))


def recent_sound_kpis(spark: SparkSession, data_dir: str, n: int = NEWEST_ROWS) -> DataFrame:
    """sound_kpis over the newest ``n`` rows only."""
    return agg.sound_kpis(_latest(_table(spark, data_dir, "ws302_sonido"), n))


def recent_air_kpis(spark: SparkSession, data_dir: str, n: int = NEWEST_ROWS) -> DataFrame:
    """air_kpis over the newest ``n`` rows, plus the number of those rows."""
    return agg.air_kpis(_latest(_table(spark, data_dir, "em500_co2"), n), with_count=True)


def recent_distance_kpis(spark: SparkSession, data_dir: str, n: int = NEWEST_ROWS) -> DataFrame:
    """distance_kpis over the newest ``n`` rows."""
    return agg.distance_kpis(_latest(_table(spark, data_dir, "em310_soterrados"), n))


# --- rankings, shares and bands ---------------------------------------------

def mean_laeq_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses ranked by mean LAeq, loudest first, over the whole history."""
    return agg.mean_by_group(_table(spark, data_dir, "ws302_sonido"), "Address", "LAeq", "mean_laeq")


def recent_loudest_locations(spark: SparkSession, data_dir: str, n: int = NEWEST_ROWS) -> DataFrame:
    """Mean LAeq per address over the newest ``n`` rows, loudest first."""
    latest = _latest(_table(spark, data_dir, "ws302_sonido"), n)
    return agg.mean_by_group(latest, "Address", "LAeq", "mean_laeq")


def noise_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of numeric sound readings per noise band."""
    return agg.noise_band_share(_table(spark, data_dir, "ws302_sonido"))


def noise_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric sound reading with its noise band."""
    return agg.noise_bands(_table(spark, data_dir, "ws302_sonido"))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of buried-sensor rows per non-null status."""
    return agg.status_share(_table(spark, data_dir, "em310_soterrados"))


def recent_status_share(spark: SparkSession, data_dir: str, n: int = NEWEST_ROWS) -> DataFrame:
    """status_share over the newest ``n`` rows."""
    return agg.status_share(_latest(_table(spark, data_dir, "em310_soterrados"), n))


# --- profiles ---------------------------------------------------------------

def hourly_profile(spark: SparkSession, data_dir: str, table: str = "ws302_sonido", measure: str = "LAeq") -> DataFrame:
    """Mean of a measure per UTC hour of day."""
    return agg.hourly_profile(_table(spark, data_dir, table), measure)


def daily_mean(spark: SparkSession, data_dir: str, table: str = "ws302_sonido", measure: str = "LAeq") -> DataFrame:
    """Mean of a measure per UTC calendar date."""
    return agg.daily_mean(_table(spark, data_dir, table), measure)


def weekday_hour_mean(spark: SparkSession, data_dir: str, table: str = "ws302_sonido", measure: str = "LAeq") -> DataFrame:
    """Mean of a measure per weekday (Monday 0) and hour."""
    return agg.weekday_hour_mean(_table(spark, data_dir, table), measure)


def weekday_hour_grid(spark: SparkSession, data_dir: str, table: str = "ws302_sonido", measure: str = "LAeq") -> DataFrame:
    """The 24-hour by 7-day heat map of a measure."""
    return agg.weekday_hour_grid(_table(spark, data_dir, table), measure)


# --- distributions ----------------------------------------------------------

def box_laeq_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of LAeq per address."""
    return dist.box_by_group(_table(spark, data_dir, "ws302_sonido"), "Address", "LAeq")


def box_distance_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of distance per buried device."""
    return dist.box_by_group(_table(spark, data_dir, "em310_soterrados"), "device_name", "distance")


def recent_box_distance_by_device(spark: SparkSession, data_dir: str, n: int = NEWEST_ROWS) -> DataFrame:
    """box_distance_by_device over the newest ``n`` rows."""
    latest = _latest(_table(spark, data_dir, "em310_soterrados"), n)
    return dist.box_by_group(latest, "device_name", "distance")


def box_outliers(spark: SparkSession, data_dir: str, table: str = "ws302_sonido",
                 key: str = "Address", measure: str = "LAeq") -> DataFrame:
    """Readings outside the whiskers of their group's box plot."""
    return dist.box_outliers(_table(spark, data_dir, table), key, measure)


def box_overall(spark: SparkSession, data_dir: str, table: str = "em500_co2", measure: str = "co2") -> DataFrame:
    """Box-plot statistics and mean of one measure over a whole table."""
    return dist.box_overall(_table(spark, data_dir, table), measure)


def describe_measure(spark: SparkSession, data_dir: str, table: str = "ws302_sonido", measure: str = "LAeq",
                     start=None, end=None) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of a measure."""
    df = _table(spark, data_dir, table)
    if start is not None or end is not None:
        df = _filter_time_range(df, start, end)
    return dist.describe_measure(df, measure)


# --- row-level selections and conversions -----------------------------------

def latest_readings(spark: SparkSession, data_dir: str, table: str = "ws302_sonido", n: int = NEWEST_ROWS) -> DataFrame:
    """The newest ``n`` rows of a table, every column, before any cleaning."""
    return _latest(_table(spark, data_dir, table), n)


def filter_time_range(spark: SparkSession, data_dir: str, table: str = "em500_co2", start=None, end=None) -> DataFrame:
    """Rows with an event time within the inclusive bounds."""
    return _filter_time_range(_table(spark, data_dir, table), start, end)


def measure_values(spark: SparkSession, data_dir: str, table: str = "em500_co2", measure: str = "temperature") -> DataFrame:
    """id, time and the numeric value of a measure, for rows that hold a number."""
    return _measure_values(_table(spark, data_dir, table), measure)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four air measures of every stored air row as numbers (null when not numeric)."""
    df = _table(spark, data_dir, "em500_co2")
    return df.select("id", *[numeric(m).alias(m) for m in AIR_MEASURES])


def valid_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stored air measure passes the ingest's validity rule."""
    df = _table(spark, data_dir, "em500_co2")
    flags = [is_valid(m).alias(f"{m}_valid") for m in AIR_MEASURES]
    out = df.select("id", *flags)
    any_valid = F.col("co2_valid")
    for m in AIR_MEASURES[1:]:
        any_valid = any_valid | F.col(f"{m}_valid")
    return out.withColumn("any_valid", any_valid)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, date, weekday name and number of every timed sound reading (UTC)."""
    df = _table(spark, data_dir, "ws302_sonido").where(F.col("time").isNotNull())
    return _calendar_parts(df.select("id", "time")).drop("time")


def compare_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """LAeq, LAI and LAImax melted into one series each, for rows with a numeric LAeq."""
    return reshape.compare_measures(_table(spark, data_dir, "ws302_sonido"))


def time_series(spark: SparkSession, data_dir: str, table: str = "em500_co2", measure: str = "co2",
                by: str | None = "device_name") -> DataFrame:
    """Raw numeric points of a measure in time order, split by ``by``."""
    return reshape.time_series(_table(spark, data_dir, table), measure, by)


def moving_average(spark: SparkSession, data_dir: str, table: str = "em500_co2", measure: str = "co2",
                   start=None, end=None) -> DataFrame:
    """Ten-reading moving average in newest-first order (each row and its nine newer rows)."""
    return _moving(spark, data_dir, table, measure, start, end, newest=True)


def trailing_moving_average(spark: SparkSession, data_dir: str, table: str = "em500_co2", measure: str = "co2",
                            start=None, end=None) -> DataFrame:
    """Usual trailing ten-reading moving average in time order."""
    return _moving(spark, data_dir, table, measure, start, end, newest=False)


def _moving(spark, data_dir, table, measure, start, end, newest: bool) -> DataFrame:
    df = _filter_time_range(_table(spark, data_dir, table), start, end)
    values = _measure_values(df, measure)
    order = newest_first() if newest else [F.asc("time"), F.asc("id")]
    return moving_mean(values, "value", order).select("id", "time", "value", "moving_avg")


# --- whole tables -----------------------------------------------------------

def read_readings(spark: SparkSession, data_dir: str, table: str = "ws302_sonido") -> DataFrame:
    """A stored table in full, typed as stored; an unknown table is an error."""
    use_utc(spark)
    if table not in ALL_TABLES:
        raise ValueError(f"unknown table {table!r}; expected one of {', '.join(ALL_TABLES)}")
    return _read_readings(spark, f"{data_dir.rstrip('/')}/{table}.parquet")


def preview_readings(spark: SparkSession, data_dir: str, table: str = "em310_soterrados",
                     columns=("id", "time", "device_name", "distance", "status"), n: int = 5) -> DataFrame:
    """A few columns of the rows with the smallest ids."""
    return _preview(_table(spark, data_dir, table), columns, n)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the three family tables (0 for an empty one)."""
    use_utc(spark)
    return reshape.table_counts({t: read_table(spark, data_dir, t) for t in FAMILY_TABLES})


# Column order of the four-table union.
UNION_COLUMNS = (
    "tipo_sensor", "id", "time", "device_name", "tenant_name", "Address", "Location", "distance", "status",
    *[c for m in AIR_MEASURES for c in (m, f"{m}_status", f"{m}_message")],
    "LAeq", "LAI", "LAImax", "data_json", "created_at",
)


def union_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four reading tables stacked by column name and tagged with their table."""
    use_utc(spark)
    union = reshape.union_families({t: read_table(spark, data_dir, t) for t in ALL_TABLES})
    return union.select(*UNION_COLUMNS)


def to_long(spark: SparkSession, data_dir: str, table: str = "em310_soterrados") -> DataFrame:
    """One row per cell of a table: id, time, device name, variable and text value."""
    return reshape.to_long(_table(spark, data_dir, table))
