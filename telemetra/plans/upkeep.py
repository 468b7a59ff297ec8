"""Jobs that mend stored readings: repeats, losses, spellings and missing places.

Each writes its result to new tables and leaves the given ones as they are.
``out_dir`` names their folder; by default it is a fresh one in the shared work
folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.families import FAMILIES, WS302
from telemetra.operators import ingest, places, repeats
from telemetra.session import cut, read_table, run_dir, spread_if_narrow, table_path, use_utc
from telemetra.sources.tables import ALL_TABLES


def _rewritten(spark: SparkSession, data_dir: str, out_dir: str, find, rewrite) -> DataFrame:
    """Write each family table as ``rewrite(table, found, family)``; returns what ``find(table, family)`` found, by table."""
    use_utc(spark)
    parts = []
    for family in FAMILIES:
        table = read_table(spark, data_dir, family.table)
        found = cut(find(table, family), "found")
        rewrite(table, found, family).write.parquet(table_path(out_dir, family.table))
        parts.append(found.select(F.lit(family.table).alias("tabla"), "*"))
    return reduce(DataFrame.unionByName, parts)


def remove_repeated_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three family tables with each reading stored once.

    Returns the rows that stay and how many each stands for.
    """
    return _rewritten(
        spark, data_dir, out_dir or run_dir(spark, "stored-once"), repeats.stored_once,
        lambda table, kept, _: table.join(kept, "id", "left_semi"),
    )


def restore_missing_places(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three family tables with missing addresses and locations taken from the same sensor's other readings.

    A sound sensor is known by its location, so only its address can be
    restored.  Returns the filled cells.
    """
    fields = lambda family: ["Address"] if family is WS302 else ["Address", "Location"]
    sensor = lambda family: "Location" if family is WS302 else "device_name"
    return _rewritten(
        spark, data_dir, out_dir or run_dir(spark, "with-places"),
        lambda table, family: places.missing_places(table, sensor(family), fields(family)),
        lambda table, found, family: places.with_places(table, found, fields(family)),
    )


def merge_address_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table that maps every spelling of an address in all four tables to one, and return it."""
    use_utc(spark)
    addresses = reduce(DataFrame.unionByName, (read_table(spark, data_dir, t).select("Address") for t in ALL_TABLES))
    return cut(places.merge_spellings(addresses), "places")


def find_lost_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every message whose reading never reached its table, as happens when a database is down.

    Writes these messages unchanged, each once, to ``lost_messages`` in
    ``out_dir``, ready to be sent again.  Returns them by table with the time of
    the reading.
    """
    use_utc(spark)
    position = ["topic", "partition", "offset"]
    messages = read_table(spark, data_dir, "envelopes")
    prepared = ingest.prepare_records(spread_if_narrow(messages)).where(~F.col("defaulted"))
    lost = []
    for family in FAMILIES:
        expected = ingest.family_readings(prepared, family, position)
        stored = read_table(spark, data_dir, family.table)
        lost.append(repeats.not_stored(expected, stored, family).select(F.lit(family.table).alias("tabla"), *position, "time").distinct())
    found = cut(reduce(DataFrame.unionByName, lost), "lost")
    messages.join(found, position, "left_semi").dropDuplicates(position) \
        .select(messages.columns).write.parquet(table_path(out_dir or run_dir(spark, "resend"), "lost_messages"))
    return found
