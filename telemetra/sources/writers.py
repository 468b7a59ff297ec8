"""Sinks: topic messages, document collections and whole-table exports.

Offline, the topic is a folder of text lines or Parquet and a document
collection is a Parquet table of JSON texts; the same DataFrames go to a
Kafka or document-store connector through ``fmt`` and ``options``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timeparse import iso_text
from telemetra.operators.reshape import to_long
from telemetra.session import path_exists
from telemetra.sources.tables import mark_ids_below, next_id, with_row_ids

LONG_SCHEMA = "id bigint, time timestamp, device_name string, variable string, valor string"


def publish_messages(df: DataFrame, target: str, fmt: str = "text", options: dict | None = None) -> None:
    """Send one unkeyed message per row of ``value``.

    ``fmt="kafka"`` with ``options={"kafka.bootstrap.servers": ..., "topic": ...}``
    writes to a topic; ``text`` appends one line per message.
    """
    writer = df.select("value").write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("append").format(fmt).save(target)


def append_documents(docs: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append sparse documents (tipo, partition, offset, doc) to the collection."""
    docs.write.mode("append").format(fmt).options(**(options or {})).save(target)


def record_documents(df: DataFrame) -> DataFrame:
    """Every column of every row as one JSON document, nulls written as JSON null.

    Timestamps become ISO-8601 UTC text.
    """
    cols = []
    for name, kind in df.dtypes:
        c = iso_text(F.col(name)) if kind.startswith("timestamp") else F.col(name)
        cols.append(c.alias(name))
    return df.select(F.col("id"), F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("doc"))


def export_records(df: DataFrame, target: str, fmt: str = "parquet") -> bool:
    """Bulk-write a table as documents; nothing is written for an empty table.

    Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    record_documents(df).write.mode("append").format(fmt).save(target)
    return True


def export_long(spark: SparkSession, df: DataFrame, target: str, fmt: str = "parquet",
                options: dict | None = None) -> None:
    """Create the long table if absent and append the melted rows in one job.

    Parquet rows are written through Spark's job commit, so a failed run
    leaves no partial rows behind; each row gets a fresh unique id.  With
    ``fmt="jdbc"`` (``options`` holding url, dbtable and credentials) Spark
    creates the table when absent and the database assigns the ids; each
    partition commits on its own there.
    """
    melted = to_long(df).select("time", "device_name", "variable", "valor")
    if fmt == "jdbc":
        melted.write.format("jdbc").options(**(options or {})).mode("append").save()
        return
    if not path_exists(spark, target):
        spark.createDataFrame([], LONG_SCHEMA).write.mode("ignore").parquet(target)
    start = next_id(spark, target)
    with_row_ids(melted, start).drop("created_at").write.mode("append").parquet(target)
    mark_ids_below(spark, target, start)
