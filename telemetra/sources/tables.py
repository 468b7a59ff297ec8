"""Stored family tables: reading and appending with row ids and load times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.families import BY_TABLE, OTHER_COLUMNS, OTHER_TABLE
from telemetra.session import path_exists

ALL_TABLES = ("em310_soterrados", "em500_co2", "ws302_sonido", OTHER_TABLE)

# monotonically_increasing_id keeps the row number within a partition in its low 33 bits.
_ROW_BITS = (1 << 33) - 1
# Streamed batches take ids from their own range: batch b owns
# [b * BATCH_ID_STRIDE + 1, (b + 1) * BATCH_ID_STRIDE], room for 2^36 rows per batch.
BATCH_ID_STRIDE = 1 << 36


def stored_columns(table: str) -> tuple:
    """Columns of a stored table between ``id`` and ``created_at``."""
    cols = BY_TABLE[table].table_columns if table in BY_TABLE else OTHER_COLUMNS
    return ("time", *cols)


def table_schema(table: str) -> str:
    """DDL of a stored table: id, time, its text columns, created_at."""
    text = ", ".join(f"`{c}` string" for c in stored_columns(table)[1:])
    return f"id bigint, time timestamp, {text}, created_at timestamp"


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table in full, typed as stored; a missing table is an error."""
    return spark.read.format(fmt).load(path)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, with no rows if nothing was ever written there."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ensure_table(spark: SparkSession, path: str, table: str) -> None:
    """Create an empty table at ``path`` unless one is already there."""
    if path_exists(spark, path):
        return
    spark.createDataFrame([], table_schema(table)).write.mode("ignore").parquet(path)


def _id_marks(path: str) -> str:
    # A name starting with "_" is skipped by Spark's file listing, so the
    # marks never show up as table rows.
    return f"{path.rstrip('/')}/_id_marks"


def next_id(spark: SparkSession, path: str) -> int:
    """1 + the largest id stored at ``path`` (1 for an empty or absent table).

    Every append records the first id it used (``mark_ids_below``); all ids
    below the highest mark are already stored.  Only rows at or above it are
    searched for the maximum, and that filter reaches the Parquet scan, so
    row groups of earlier loads are skipped by their statistics instead of
    scanning the whole id column.  Rows appended by other writers are at or
    above the mark too, so the answer stays exact.
    """
    if not path_exists(spark, path):
        return 1
    floor = 1
    if path_exists(spark, _id_marks(path)):
        floor = spark.read.schema("below bigint").json(_id_marks(path)).agg(F.max("below")).first()[0] or 1
    top = spark.read.parquet(path).where(F.col("id") >= F.lit(floor)).agg(F.max("id")).first()[0]
    return floor if top is None else max(floor, int(top) + 1)


def mark_ids_below(spark: SparkSession, path: str, below: int) -> None:
    """Record that every id below ``below`` is stored at ``path`` (one tiny file per append)."""
    spark.createDataFrame([(int(below),)], "below bigint").coalesce(1).write.mode("append").json(_id_marks(path))


def with_row_ids(df: DataFrame, base) -> DataFrame:
    """Prepend a dense unique ``id`` (``base``, ``base + 1``, ...) and append ``created_at``.

    Positions come from per-partition row counts: a table with one row per
    partition, whose size is bounded by the partition count, is broadcast
    and turned into running offsets.  No shuffle of the rows themselves.
    The input should be deterministic per partition (a scan or a persisted
    batch), so the counts and the rows see the same partitions.
    """
    base_col = base if isinstance(base, Column) else F.lit(base).cast("long")
    cols = df.columns
    tagged = df.withColumns({
        "_pid": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)),
    })
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return tagged.join(F.broadcast(offsets), "_pid").select(
        (base_col + F.col("_off") + F.col("_row")).alias("id"), *cols,
        F.current_timestamp().alias("created_at"),
    )


def ensure_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the four reading tables under ``root`` where absent, then list them.

    A table that exists keeps its rows.  Returns one row per table: its name,
    column names and number of rows.
    """
    listed = None
    for table in ALL_TABLES:
        path = f"{root.rstrip('/')}/{table}"
        ensure_table(spark, path, table)
        stored = spark.read.parquet(path)
        row = stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("tabla"), F.array(*map(F.lit, stored.columns)).alias("columns"), "rows")
        listed = row if listed is None else listed.unionByName(row)
    return listed


def append_readings(spark: SparkSession, df: DataFrame, path: str, table: str, extra=(),
                    fmt: str = "parquet", options: dict | None = None) -> None:
    """Append readings (stored columns without id and created_at) to a family table.

    Adds a row id and the load time; there is no deduplication, so appending
    the same rows twice stores them twice.  ``extra`` columns (such as the
    source position) are kept after the stored ones.  With ``fmt="jdbc"``
    (``options`` holding url, dbtable and credentials) the database assigns
    id and load time itself, and each partition commits on its own.
    """
    cols = list(stored_columns(table))
    if fmt == "jdbc":
        df.select(*cols).write.format("jdbc").options(**(options or {})).mode("append").save()
        return
    start = next_id(spark, path)
    rows = with_row_ids(df.select(*cols, *extra), start)
    rows.select("id", *cols, "created_at", *extra).write.mode("append").parquet(path)
    mark_ids_below(spark, path, start)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``path``, replacing it.

    With dynamic partition overwrite only that batch's partition is
    replaced, so running the same batch again leaves one copy.
    """
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def write_batch_readings(df: DataFrame, path: str, table: str, batch_id: int, extra=(), offsets=None) -> None:
    """Store one micro-batch of readings with ids from the batch's own id range.

    ``offsets`` optionally maps partition id to the number of this table's
    rows in earlier partitions (already known to the caller), which saves
    the counting pass.
    """
    cols = list(stored_columns(table))
    base = batch_id * BATCH_ID_STRIDE + 1
    if offsets is None:
        rows = with_row_ids(df.select(*cols, *extra), base)
    else:
        rows = with_known_offsets(df.select(*cols, *extra), base, offsets)
    write_batch(rows.select("id", *cols, "created_at", *extra), path, batch_id)


def with_known_offsets(df: DataFrame, base: int, offsets: dict) -> DataFrame:
    """As ``with_row_ids``, with the per-partition offsets given (one entry per partition)."""
    spark = df.sparkSession
    table = spark.createDataFrame(sorted(offsets.items()), "_pid int, _off bigint")
    cols = df.columns
    tagged = df.withColumns({
        "_pid": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)),
    })
    return tagged.join(F.broadcast(table), "_pid").select(
        (F.lit(base).cast("long") + F.col("_off") + F.col("_row")).alias("id"), *cols,
        F.current_timestamp().alias("created_at"),
    )
