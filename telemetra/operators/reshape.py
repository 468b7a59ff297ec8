"""Reshaping: long format, unions, per-table counts and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.families import SOUND_MEASURES
from telemetra.functions.numeric import numeric


def _text(df: DataFrame, c: str):
    kind = dict(df.dtypes)[c]
    if kind.startswith("timestamp"):
        t = F.col(c)
        whole = F.date_format(t, "yyyy-MM-dd HH:mm:ss")
        # Six fraction digits only when the time has a fraction.
        return F.when(F.date_trunc("second", t) == t, whole).otherwise(F.date_format(t, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return F.col(c).cast("string")


def to_long(df: DataFrame, id_col: str = "id", time_col: str = "time", name_col: str = "device_name") -> DataFrame:
    """One ``(id, time, device_name, variable, valor)`` row per cell, every column included.

    ``valor`` is the cell as text (timestamps in UTC, fraction only when not
    zero), null for a null cell; ``device_name`` is ``N/A`` when the table has
    no such column.
    """
    name = F.col(name_col) if name_col in df.columns else F.lit("N/A")
    cols = df.columns
    texts = df.select(
        F.col(id_col).alias("_id"), F.col(time_col).alias("_time"), name.alias("_name"),
        *[_text(df, c).alias(c) for c in cols],
    )
    return texts.unpivot(["_id", "_time", "_name"], cols, "variable", "valor").select(
        F.col("_id").alias("id"), F.col("_time").alias("time"), F.col("_name").alias("device_name"),
        "variable", "valor",
    )


def union_families(tables: dict[str, DataFrame]) -> DataFrame:
    """Bag union by column name, tagging rows with ``tipo_sensor``; absent columns are null."""
    out = None
    for name, df in tables.items():
        tagged = df.select(F.lit(name).alias("tipo_sensor"), "*")
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (tabla, count) row per table; a global count keeps empty tables at 0."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("tabla"), "count")
        out = row if out is None else out.unionByName(row)
    return out


def compare_measures(df: DataFrame, measures=SOUND_MEASURES, lead: str = "LAeq") -> DataFrame:
    """Melt the sound measures of rows with a numeric ``lead`` into (id, time, variable, value)."""
    nums = df.select("id", "time", *[numeric(m).alias(m) for m in measures]).where(F.col(lead).isNotNull())
    return (
        nums.unpivot(["id", "time"], list(measures), "variable", "value")
        .orderBy(F.asc_nulls_last("time"), "id", "variable")
    )


def time_series(df: DataFrame, measure: str, by: str | None = None) -> DataFrame:
    """Raw points of ``measure`` with a number, split by ``by``, in time order."""
    series = F.col(by).cast("string") if by else F.lit(None).cast("string")
    return (
        df.select("id", series.alias("series"), "time", numeric(measure).alias("value"))
        .where(F.col("value").isNotNull())
        .orderBy(F.asc_nulls_first("series"), F.asc_nulls_last("time"), "id")
    )
