"""Streaming jobs: process everything available, then return the stored result.

Each job streams its input with an ``availableNow`` trigger into a fresh
folder of the shared work folder (outputs and checkpoint together), waits
for the stream to finish and returns the stored output as a DataFrame.  The
same start functions run continuously when given other triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.families import EM310, EM500, FAMILIES, WS302, Family
from telemetra.operators import ingest
from telemetra.session import cut, read_table, run_dir, spread_if_narrow, table_path, use_utc
from telemetra.sources.tables import stored_columns
from telemetra.streaming import aggregates as agg
from telemetra.streaming import history
from telemetra.streaming.ingest import (
    CLASSIFIED_COLUMNS, FILES_PER_BATCH, POSITION, read_classified, read_output, start_classified_ingest, start_family_ingest,
)
from telemetra.streaming.sources import read_envelope_stream as _envelope_stream
from telemetra.streaming.sources import stream_table


# Streaming jobs whose result, once every row has arrived, is the batch
# figure of the same name over the whole table.
BATCH_FIGURE = {
    "stream_sound_kpis": "sound_kpis",
    "stream_hourly_profile": "hourly_profile",
    "stream_noise_band_share": "noise_band_share",
    "stream_table_counts": "table_counts",
}


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return _envelope_stream(spark, table_path(data_dir, "envelopes"), max_files_per_trigger=FILES_PER_BATCH)


def _spread_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic for streams that decode it before they combine anything."""
    return spread_if_narrow(_topic(spark, data_dir), read_table(spark, data_dir, "envelopes"))


def read_envelope_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record from the earliest, with its position and value as text."""
    out = run_dir(spark, "topic-copy")
    records = _topic(spark, data_dir).select(
        *POSITION, "timestamp", F.col("value").cast("string").alias("value"),
    )
    query = records.writeStream.format("parquet").option("path", f"{out}/records") \
        .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(f"{out}/records")


def run_family_ingest(spark: SparkSession, data_dir: str, families=FAMILIES, now=None) -> str:
    """Ingest the whole topic into a fresh folder; returns the folder."""
    out = run_dir(spark, "ingest")
    start_family_ingest(_topic(spark, data_dir), out, families, now).awaitTermination()
    return out


def family_table(spark: SparkSession, out_dir: str, family: Family) -> DataFrame:
    """What a family ingest stored: source position and stored columns."""
    return read_output(spark, out_dir, family.table).select(*POSITION, *stored_columns(family.table))


def ingest_em310_stream(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Stream the topic into the buried-distance table; returns the stored rows."""
    return family_table(spark, run_family_ingest(spark, data_dir, (EM310,), now), EM310)


def ingest_em500_stream(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Stream the topic into the air-quality table; returns the stored rows."""
    return family_table(spark, run_family_ingest(spark, data_dir, (EM500,), now), EM500)


def ingest_ws302_stream(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Stream the topic into the sound-level table; returns the stored rows."""
    return family_table(spark, run_family_ingest(spark, data_dir, (WS302,), now), WS302)


def stream_batch_counts(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Readings stored per micro-batch and family by a three-family ingest."""
    out = run_family_ingest(spark, data_dir, FAMILIES, now)
    return read_output(spark, out, "batch_counts").select("batch_id", "family", "n")


# Output columns of the classified ingest.
CLASSIFIED_OUTPUT = (
    *POSITION, "target", "time", "device_name", "tenant_name", "Address", "Location",
    "distance", "status", "co2", "temperature", "humidity", "pressure", "LAeq", "LAI", "LAImax",
)


def ingest_classified_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every well-formed record to exactly one of the four tables; returns them stacked."""
    out = run_dir(spark, "classified")
    start_classified_ingest(_topic(spark, data_dir), out).awaitTermination()
    stacked = None
    for target in CLASSIFIED_COLUMNS:
        part = read_classified(spark, out, target).withColumn("target", F.lit(target))
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    return stacked.select(*CLASSIFIED_OUTPUT)


def hourly_history_from_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One hourly history of every measure and sensor, each message counted once; written as a table.

    A call with the ``out_dir`` of an earlier one reads only what is new on the
    topic and adds it.
    """
    use_utc(spark)
    out = out_dir or run_dir(spark, "hourly-history")
    topic = _topic(history.state_session(spark), data_dir)
    history.start_hourly_history(topic, out).awaitTermination()
    return cut(history.read_hourly_history(spark, out), "hourly-history")


# --- running figures --------------------------------------------------------

def _complete(spark: SparkSession, name: str, aggregate: DataFrame) -> DataFrame:
    out = run_dir(spark, name)
    agg.start_complete(aggregate, f"{out}/result", f"{out}/_checkpoint").awaitTermination()
    return agg.read_complete(spark, f"{out}/result", aggregate.schema)


def _sound_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, table_path(data_dir, "ws302_sonido"))


def stream_sound_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline sound figures kept current as the sound table grows."""
    result = _complete(spark, "sound-kpis", agg.running_sound_kpis(_sound_stream(spark, data_dir)))
    one = spark.range(1).select(F.lit(1).alias("_k"))
    joined = one.join(result.withColumn("_k", F.lit(1)), "_k", "left")
    return joined.select(
        (F.col("total") / F.col("readings")).alias("mean_laeq"), "max_laeq", "min_laeq",
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
    )


def stream_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day sound profile kept current as readings arrive."""
    return _complete(spark, "hourly-profile", agg.running_hourly_profile(_sound_stream(spark, data_dir))) \
        .select("hour", "mean_value", "readings")


def stream_noise_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of sound readings per noise band, kept current."""
    counts = _complete(spark, "band-share", agg.running_band_counts(_sound_stream(spark, data_dir)))
    return counts.withColumn("share", F.col("readings") / counts.agg(F.sum("readings")).scalar())


FAMILY_TABLES = tuple(f.table for f in FAMILIES)


def stream_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three family tables kept current as they grow (0 when empty)."""
    use_utc(spark)
    streams = {t: stream_table(spark, table_path(data_dir, t)) for t in FAMILY_TABLES}
    counts = _complete(spark, "table-counts", agg.running_table_counts(streams))
    names = spark.createDataFrame([(t,) for t in FAMILY_TABLES], "tabla string")
    return names.join(counts, "tabla", "left").select(
        "tabla", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def live_loudest_locations(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Mean LAeq per address over the sound readings accepted from the topic so far."""
    rows = agg.accepted_sound(_spread_topic(spark, data_dir), now)
    return _complete(spark, "live-loudest", agg.running_mean_by_address(rows)) \
        .select("Address", "mean_laeq", "readings")


def stream_rejection_counts(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Quarantine the topic's rejected records, then keep a running count per reason.

    Two streams: the first appends rejected records to the quarantine (an
    exactly-once file sink); the second counts the quarantine as it grows.
    """
    out = run_dir(spark, "quarantine")
    prepared = ingest.prepare_records(_spread_topic(spark, data_dir), now)
    rejected = ingest.rejected_records(prepared)
    rejected.writeStream.format("parquet").option("path", f"{out}/rejected") \
        .option("checkpointLocation", f"{out}/_checkpoint_rejected").trigger(availableNow=True) \
        .start().awaitTermination()
    quarantine = stream_table(spark, f"{out}/rejected", schema=rejected.schema)
    counts = agg.running_rejection_counts(quarantine)
    agg.start_complete(counts, f"{out}/counts", f"{out}/_checkpoint_counts").awaitTermination()
    return agg.read_complete(spark, f"{out}/counts", counts.schema).select("reason", "records")
