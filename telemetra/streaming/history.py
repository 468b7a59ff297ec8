"""The hourly history of every measure and sensor, kept from the topic.

A gateway that restarts, or a topic that is read again, delivers messages more
than once.  So a message counts by its content: the stream remembers a digest of
each value it has seen, and a copy never reaches the sums, however much later it
arrives.  Only the sums of a micro-batch are stored, as the partition of that
batch; running the batch again replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra.families import FAMILIES
from telemetra.functions.numeric import numeric
from telemetra.operators import ingest
from telemetra.operators.repeats import source_column
from telemetra.session import use_utc
from telemetra.sources.tables import read_or_empty, write_batch
from telemetra.streaming.ingest import checkpoint_path

SUMS = "family string, source string, hour timestamp, measure string, n bigint, total double, low double, high double, batch_id bigint"


def hourly_sums(records: DataFrame) -> DataFrame:
    """Count, sum, minimum and maximum of every measure per family, source and UTC hour.

    Takes the readings that the family ingest would store and whose message
    gives a time.  Each record is decoded once, also if several families take it.
    """
    prepared = ingest.prepare_records(records).where(~F.col("defaulted") & F.col("event_time").isNotNull())
    values = []
    for family in FAMILIES:
        columns = ingest.family_columns(family)
        cells = F.array(*(F.struct(
            F.lit(family.name).alias("family"), columns[source_column(family)].alias("source"),
            F.lit(m).alias("measure"), numeric(columns[m]).alias("v"),
        ) for m in family.measures))
        values.append(F.when(F.col(ingest.ACCEPT_FLAG[family.name]), cells).otherwise(F.filter(cells, lambda _: F.lit(False))))
    return (
        prepared.select(F.date_trunc("hour", "event_time").alias("hour"), F.inline(F.concat(*values))).where("v IS NOT NULL")
        .groupBy("family", "source", "hour", "measure")
        .agg(F.count("v").alias("n"), F.sum("v").alias("total"), F.min("v").alias("low"), F.max("v").alias("high"))
    )


def state_session(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state on disk, with the settings of ``spark`` otherwise.

    One digest a message adds up to more than the executors' memory holds.
    """
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    use_utc(session)
    return session


def start_hourly_history(topic: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the hourly history of ``topic`` in ``out_dir``.

    Starting again with the same folder goes on where the last run stopped.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(hourly_sums(batch), f"{out_dir}/sums", batch_id)

    distinct = topic.withColumn("_digest", F.unhex(F.sha2("value", 256))).dropDuplicates(["_digest"]).drop("_digest")
    writer = distinct.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_path(out_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_hourly_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The history stored so far: one row per family, source, hour and measure."""
    sums = read_or_empty(spark, f"{out_dir}/sums", SUMS)
    return sums.groupBy("family", "source", "hour", "measure").agg(
        F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("mean_value"),
        F.min("low").alias("min_value"), F.max("high").alias("max_value"),
    )
