"""Calendar parts of an event time, in the session time zone (UTC in our jobs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(t) -> Column:
    return F.hour(_col(t))


def weekday_monday0(t) -> Column:
    """Weekday number, Monday 0 to Sunday 6 (``dayofweek`` starts on Sunday)."""
    return F.weekday(_col(t))


def day_name(t) -> Column:
    return F.date_format(_col(t), "EEEE")


def calendar_parts(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Add hour, date, day_name and weekday derived from the event time."""
    t = F.col(time_col)
    return df.select(
        "*",
        hour_of_day(t).alias("hour"),
        F.to_date(t).alias("date"),
        day_name(t).alias("day_name"),
        weekday_monday0(t).alias("weekday"),
    )
