"""Session helpers: time zone, table paths and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All calendar parts (hour, date, weekday) are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (a Parquet file or folder named ``<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from the session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  It must be on storage every executor
    can reach.  Only when neither is set and Spark runs in local mode, where
    all executors share one machine, is a fresh local folder set; on a
    cluster the jobs that need it refuse to run instead.
    """
    found = spark.sparkContext._jsc.sc().getCheckpointDir()
    if found.isDefined():
        return found.get()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a location every executor can reach"
    )


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def spread_if_narrow(df: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """Spread rows over the cluster's cores when the input has fewer partitions.

    A topic dump in one unsplittable file, or a topic with few partitions,
    arrives as a handful of partitions while decoding JSON is CPU-bound.
    Inputs that already have at least one partition per core (any large
    input) are returned unchanged, so no shuffle is added at scale.  A stream
    has no partitions before it runs; ``table`` is then the same input as a table.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (df if table is None else table).rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


_blocks: list[list[tuple[str, str | None]]] = []  # folders and table names written by ``cut``, for each open block of ``temporary_tables``


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove at the end of the block the intermediate tables that jobs wrote inside it.

    Jobs return DataFrames that may still read such tables, so write results
    inside the block too.
    """
    made: list[tuple[str, str | None]] = []
    _blocks.append(made)
    try:
        yield
    finally:
        _blocks.remove(made)
        for folder, table in made:
            if table:
                spark.sql(f"DROP TABLE IF EXISTS {table}")
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut(df: DataFrame, name: str, partition_by: str | None = None, bucket_by: str | None = None, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` under a fresh folder of the shared work folder and read it back.

    Ends the lineage there: later steps that use the result more than once
    read the written table instead of recomputing (and re-sorting) it, and a
    lost executor costs a re-read rather than a recomputation.

    ``partition_by`` lays rows out in one folder per value, so that a filter on
    that column reads only its rows.  ``bucket_by`` deals rows by that column
    into as many sorted buckets as shuffles have partitions; two tables so
    written are joined and grouped by it without a shuffle.

    ``row_group_bytes`` bounds what a task buffers of wide rows while it writes or reads them.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, name)
    table = f"{name}_{uuid.uuid4().hex}" if bucket_by else None
    for made in _blocks[-1:]:
        made.append((folder, table))
    path = f"{folder}/data"
    if bucket_by:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = df.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).sortBy(bucket_by)
        rows.format("parquet").option("path", path).saveAsTable(table)
        return spark.table(table)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    (writer.option("parquet.block.size", row_group_bytes) if row_group_bytes else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path) if partition_by else spark.read.parquet(path)
