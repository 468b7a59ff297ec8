"""Running figures over growing tables, with state checkpointed for restarts.

Each figure is a streaming aggregation in complete mode: Spark keeps the
per-group partial aggregates in its state store (checkpointed), so a
restart continues from the stored state instead of re-reading history.
Each micro-batch stores the complete, small result beside the previous ones,
and readers take the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from telemetra.families import WS302
from telemetra.functions.bands import noise_band
from telemetra.functions.calendar import hour_of_day
from telemetra.functions.numeric import numeric
from telemetra.operators import ingest
from telemetra.sources.tables import read_or_empty, write_batch


def running_sound_kpis(sound: DataFrame, measure: str = "LAeq") -> DataFrame:
    """Sum, count, max and min of numeric LAeq so far (the mean follows at read time)."""
    v = numeric(measure)
    return sound.select(v.alias("v")).where(F.col("v").isNotNull()).agg(
        F.sum("v").alias("total"), F.max("v").alias("max_laeq"),
        F.min("v").alias("min_laeq"), F.count(F.lit(1)).alias("readings"),
    )


def running_hourly_profile(sound: DataFrame, measure: str = "LAeq") -> DataFrame:
    """Per UTC hour of event time: mean and count of numeric readings so far."""
    v = numeric(measure)
    kept = sound.select(hour_of_day("time").alias("hour"), v.alias("v")).where(
        F.col("hour").isNotNull() & F.col("v").isNotNull()
    )
    return kept.groupBy("hour").agg(F.avg("v").alias("mean_value"), F.count(F.lit(1)).alias("readings"))


def running_band_counts(sound: DataFrame, measure: str = "LAeq") -> DataFrame:
    """Per noise band: count of numeric readings so far."""
    banded = sound.select(noise_band(numeric(measure)).alias("band")).where(F.col("band").isNotNull())
    return banded.groupBy("band").agg(F.count(F.lit(1)).alias("readings"))


def running_table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows seen so far per table, from one stream of the tables' tags."""
    tagged = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("tabla"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("tabla").agg(F.count(F.lit(1)).alias("count"))


def running_mean_by_address(sound_rows: DataFrame, measure: str = "LAeq") -> DataFrame:
    """Mean and count of numeric LAeq per exact non-null Address so far."""
    kept = sound_rows.select("Address", numeric(measure).alias("v")).where(
        F.col("v").isNotNull() & F.col("Address").isNotNull()
    )
    return kept.groupBy("Address").agg(F.avg("v").alias("mean_laeq"), F.count(F.lit(1)).alias("readings"))


def running_rejection_counts(rejected: DataFrame) -> DataFrame:
    """Quarantined records so far per reason."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def accepted_sound(records: DataFrame, now=None) -> DataFrame:
    """The WS302 rows a topic stream's records give, as the ingest stores them."""
    prepared = ingest.prepare_records(records, now, families=(WS302,))
    return ingest.family_readings(prepared, WS302)


def start_complete(agg: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the complete result of ``agg`` at ``out_path``, for ``read_complete``.

    A result is stored as the partition of its batch, so there is always a whole
    one to read, also while the next is written or after a crash.
    """

    def store(result: DataFrame, batch_id: int) -> None:
        write_batch(result, out_path, batch_id)

    writer = agg.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_complete(spark: SparkSession, out_path: str, schema: StructType) -> DataFrame:
    """The newest result that ``start_complete`` stored; no rows if there is none."""
    stored = read_or_empty(spark, out_path, StructType([*schema.fields, StructField("batch_id", LongType())]))
    return stored.where(F.col("batch_id") == stored.agg(F.max("batch_id")).scalar()).drop("batch_id")
