"""Stored readings compared with each other and with the topic: repeats and losses.

A reading is known by its time and its source.  Rows that lack either can't be
compared, so they are never taken for repeats and never reported as lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.families import WS302, Family


def identity(family: Family) -> tuple[str, ...]:
    """Stored columns that tell a family's readings apart."""
    return ("time", "tenant_name", "Address", "Location") if family is WS302 else ("time", "device_name")


def source_column(family: Family) -> str:
    """The stored column that names where a family's readings come from."""
    return "Address" if family is WS302 else "device_name"


def has_source(family: Family) -> Column:
    source = F.col(source_column(family))
    return source.isNotNull() & (source != "")


def is_identified(family: Family) -> Column:
    return F.col("time").isNotNull() & has_source(family)


def stored_once(df: DataFrame, family: Family) -> DataFrame:
    """(``id``, ``copies``) of the row that stays of each reading: the one stored last, then the highest id.

    Nulls in a name are equal to each other.  Rows that can't be identified stay
    as they are; they aren't grouped, so however many there are, no task has to
    take them all.
    """
    last = F.max(F.struct("created_at", "id"))  # a null load time sorts first
    known = df.where(is_identified(family)).groupBy(*identity(family)).agg(last.alias("last"), F.count(F.lit(1)).alias("copies"))
    others = df.where(~F.coalesce(is_identified(family), F.lit(False)))
    return known.select(F.col("last.id").alias("id"), "copies").unionByName(
        others.select("id", F.lit(1).cast("long").alias("copies")))


def not_stored(expected: DataFrame, stored: DataFrame, family: Family) -> DataFrame:
    """Rows of ``expected`` whose reading has no row in ``stored``, compared to the second.

    ``expected`` holds the family's stored columns and any others.
    """
    second = lambda c: F.date_trunc("second", c) if c == "time" else F.col(c)
    have = stored.where(is_identified(family)).select(*(second(c).alias(f"_{c}") for c in identity(family))).distinct()
    same = reduce(lambda a, b: a & b, (second(c).eqNullSafe(F.col(f"_{c}")) for c in identity(family)))
    return expected.where(is_identified(family)).join(have, same, "left_anti")
