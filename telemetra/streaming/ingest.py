"""Micro-batch ingest of topic records, safe to replay.

Each micro-batch is decoded once (persisted), judged by the family rules and
written to every output as the partition ``batch_id=<id>``, with dynamic
partition overwrite.  Structured Streaming replays a batch with the same id
and the same records after a failure, so a replay replaces that batch's
partition instead of adding copies.  Batch ids belong to one checkpoint:
all outputs live next to their checkpoint in one folder, so a new
checkpoint always comes with new outputs.

Output folders under ``out_dir``: one per family table, ``documents``,
``rejected`` and ``batch_counts``; the classified ingest writes one folder
per target table and ``documents``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra.families import FAMILIES
from telemetra.functions.timeparse import parse_iso_time
from telemetra.operators import envelope as env
from telemetra.operators import ingest
from telemetra.operators.publish import envelopes_from_export
from telemetra.session import spread_if_narrow
from telemetra.sources.tables import read_or_empty, table_schema, write_batch, write_batch_readings

POSITION = ("partition", "offset")
# Files per micro-batch when a backlog of files is loaded: bounds what one
# batch persists while it is written (about 128 GB at 128 MB per file).
FILES_PER_BATCH = 1024


def batch_clock(now=None):
    """The ingest clock for one micro-batch: ``now`` when given, else the driver's time, read once.

    A literal rather than ``current_timestamp()``: each output of a batch is
    its own Spark query, and a cached partition lost with its executor is
    recomputed in a later one, so a clock read per query could stamp one
    record differently in its table, its document and the quarantine.
    """
    return now if now is not None else _dt.datetime.now(_dt.timezone.utc)


def checkpoint_path(out_dir: str) -> str:
    return f"{out_dir}/_checkpoint"


#: Columns of the family ingest's outputs beside the tables.
OUTPUT_SCHEMAS = {
    "documents": "tipo string, doc string",
    "rejected": "value string, reason string",
    "batch_counts": "family string, n bigint",
}


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One output of a family ingest; it has no rows if no batch had any for it."""
    columns = OUTPUT_SCHEMAS.get(name) or table_schema(name)
    return read_or_empty(spark, f"{out_dir}/{name}", f"{columns}, partition int, offset bigint, batch_id bigint")


class FamilyIngest:
    """``foreachBatch`` function storing the readings the given families accept."""

    def __init__(self, out_dir: str, families=FAMILIES, now=None):
        self.out_dir = out_dir
        self.families = tuple(families)
        self.now = now

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        prepared = ingest.prepare_records(spread_if_narrow(batch), batch_clock(self.now), families=self.families)
        position = [c for c in POSITION if c in prepared.columns]
        stored = ingest.stored_forms(prepared, self.families, batch_id, position).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # One pass gives, per partition, the records and each family's
            # accepted rows: a table bounded by the partition count.
            names = [f.name for f in self.families]
            per_part = stored.groupBy(F.spark_partition_id().alias("_pid")).agg(
                F.count(F.lit(1)).alias("_records"),
                *[F.count(n).alias(n) for n in names],
            ).collect()
            if not per_part or sum(r["_records"] for r in per_part) == 0:
                return
            for fam in self.families:
                offsets, running = {}, 0
                for r in sorted(per_part, key=lambda r: r["_pid"]):
                    offsets[r["_pid"]] = running
                    running += r[fam.name]
                rows = stored.where(F.col(fam.name).isNotNull()).select(*position, f"{fam.name}.*")
                write_batch_readings(rows, self.path(fam.table), fam.table, batch_id, position, offsets)
            write_batch(stored.select(*position, F.inline("documents")), self.path("documents"), batch_id)
            write_batch(ingest.rejected_records(stored, position), self.path("rejected"), batch_id)
            totals = [(n, sum(r[n] for r in per_part)) for n in names]
            counts = batch.sparkSession.createDataFrame([t for t in totals if t[1] > 0], "family string, n bigint")
            write_batch(counts, self.path("batch_counts"), batch_id)
        finally:
            stored.unpersist()


class ExportIngest:
    """``foreachBatch`` function loading export rows into one family's outputs.

    Each row becomes the envelope the publisher would send, and that envelope
    goes through the family's ingest rule, exactly as publishing then
    ingesting would store it.
    """

    def __init__(self, out_dir: str, family, now=None):
        self.family = family
        self.now = now
        self.ingest = FamilyIngest(out_dir, (family,), now)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.ingest(envelopes_from_export(batch, self.family, batch_clock(self.now)), batch_id)


def _start_to_end(source: DataFrame, handler, out_dir: str) -> StreamingQuery:
    return source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path(out_dir)) \
        .trigger(availableNow=True).start()


def run_to_end(source: DataFrame, handler, out_dir: str) -> None:
    """Process everything the source holds now in bounded micro-batches, then stop."""
    _start_to_end(source, handler, out_dir).awaitTermination()


def run_all_to_end(runs) -> None:
    """``run_to_end`` for several ``(source, handler, out_dir)`` at once.

    The queries run side by side, so the scheduler fills idle cores of one
    with tasks of another.  If one fails, the others are stopped and the
    error is raised; each resumes from its own checkpoint on a rerun.
    """
    queries = []
    try:
        for source, handler, out_dir in runs:
            queries.append(_start_to_end(source, handler, out_dir))
        for q in queries:
            q.awaitTermination()
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def start_family_ingest(source: DataFrame, out_dir: str, families=FAMILIES, now=None,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ingesting a topic stream into ``out_dir`` (outputs and checkpoint).

    ``available_now`` processes what is there and stops; otherwise the
    stream runs on ``processing_time`` triggers (default: as fast as
    batches complete).  Restarting with the same ``out_dir`` resumes from
    the checkpointed offsets.
    """
    writer = source.writeStream.foreachBatch(FamilyIngest(out_dir, families, now)) \
        .option("checkpointLocation", checkpoint_path(out_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# Columns of each classified target table.
CLASSIFIED_COLUMNS = {
    target: (*POSITION, "time", *env.COMMON_COLUMNS[1:], *env.TARGET_COLUMNS[target])
    for target in env.CLASS_TARGETS
}


def read_classified(spark: SparkSession, out_dir: str, target: str) -> DataFrame:
    """One table of a classified ingest; it has no rows if no record went there."""
    kinds = {"partition": "int", "offset": "bigint", "time": "timestamp"}
    schema = ", ".join(f"`{c}` {kinds.get(c, 'string')}" for c in CLASSIFIED_COLUMNS[target])
    return read_or_empty(spark, f"{out_dir}/{target}", f"{schema}, batch_id bigint")


def classify_batch(batch: DataFrame) -> DataFrame:
    """Well-formed records with their target table and flat columns.

    ``time`` is parsed (null when absent or unparseable); columns of other
    families are null.
    """
    decoded = env.route_flags(env.decode_envelopes(batch)).where(F.col("ok"))
    flat = env.classified_columns(env.classify_first_match(env.flatten_maps(decoded)))
    return flat.withColumn("time", parse_iso_time(F.col("time")))


class ClassifiedIngest:
    """``foreachBatch`` function sending every record to exactly one table."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        flat = classify_batch(spread_if_narrow(batch))
        # Only what is stored is kept while the outputs are written, not the decoded levels and the message.
        flat = flat.select("target", *[c for c in flat.columns if c in set().union(*CLASSIFIED_COLUMNS.values())])
        flat = flat.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if flat.isEmpty():
                return
            for target, cols in CLASSIFIED_COLUMNS.items():
                rows = flat.where(F.col("target") == target).select(*cols)
                write_batch(rows, f"{self.out_dir}/{target}", batch_id)
            docs = flat.select(
                *POSITION, "target",
                F.to_json(F.struct(*[c for c in flat.columns if c not in (*POSITION, "target")]),
                          {"ignoreNullFields": "false"}).alias("doc"),
            )
            write_batch(docs, f"{self.out_dir}/documents", batch_id)
        finally:
            flat.unpersist()


def start_classified_ingest(source: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(ClassifiedIngest(out_dir)) \
        .option("checkpointLocation", checkpoint_path(out_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
