"""Whole-table exports: documents with every column, and the long readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.session import read_table, run_dir, use_utc
from telemetra.sources import writers


def export_records(spark: SparkSession, data_dir: str, table: str = "ws302_sonido") -> DataFrame:
    """Write a whole table as one document per row (nulls kept) and return (id, doc).

    Nothing is written for an empty table, and the result is then empty.
    """
    use_utc(spark)
    target = f"{run_dir(spark, 'records')}/documents"
    if not writers.export_records(read_table(spark, data_dir, table), target):
        return spark.createDataFrame([], "id bigint, doc string")
    return spark.read.parquet(target).select("id", "doc")


def export_long(spark: SparkSession, data_dir: str, table: str = "em500_co2") -> DataFrame:
    """Append the melted rows of a table to a new long table and return that table."""
    use_utc(spark)
    target = f"{run_dir(spark, 'long')}/sensores"
    writers.export_long(spark, read_table(spark, data_dir, table), target)
    return spark.read.parquet(target).select("id", "time", "device_name", "variable", "valor")
