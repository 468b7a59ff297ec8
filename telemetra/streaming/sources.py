"""Streaming sources: the topic and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schema of a topic record as a Kafka source delivers it.
TOPIC_SCHEMA = (
    "key binary, value binary, topic string, `partition` int, `offset` bigint, "
    "`timestamp` timestamp, timestampType int"
)


def _glob_escape(name: str) -> str:
    return "".join(f"[{ch}]" if ch in "[]*?{}\\" else ch for ch in name)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table (a folder, or a single file) read as a stream of its files.

    New files dropped into the folder arrive in later micro-batches.  The
    schema is taken from the data already there unless given.
    """
    reader = spark.readStream.format(fmt)
    location = path
    if _is_file(spark, path):
        # A file stream watches folders: watch the parent, keep only this file's name.
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", _glob_escape(name))
        location = parent
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(schema).load(location)


def read_envelope_stream(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from its earliest record.

    ``fmt="kafka"`` subscribes to topic ``source`` (pass
    ``kafka.bootstrap.servers`` in ``options``), starting at the earliest
    offsets and not failing when old offsets have been deleted; ``text``
    reads one message per line; any other format reads dumped records
    (``TOPIC_SCHEMA``) from a folder or file.
    """
    if fmt == "kafka":
        opts = {"subscribe": source, "startingOffsets": "earliest", "failOnDataLoss": "false"}
        opts.update(options or {})
        return spark.readStream.format("kafka").options(**opts).load()
    schema = "value string" if fmt == "text" else TOPIC_SCHEMA
    return stream_table(spark, source, fmt, schema, max_files_per_trigger)
