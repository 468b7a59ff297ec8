"""Streaming ingest: equals the batch ingest, survives a restart and a replayed batch."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from telemetra.families import FAMILIES, WS302
from telemetra.functions.timeparse import parse_iso_time
from telemetra.operators import ingest
from telemetra.session import run_dir
from telemetra.sources.tables import stored_columns
from telemetra.streaming import aggregates as agg
from telemetra.streaming import ingest as batches
from telemetra.streaming.ingest import ClassifiedIngest, FamilyIngest, checkpoint_path, start_family_ingest
from telemetra.streaming.sources import read_envelope_stream, stream_table
from tests.conftest import as_bag

NOW = dt.datetime(2024, 12, 1)


def _stored(spark, out, fam):
    return spark.read.parquet(f"{out}/{fam.table}").select("partition", "offset", *stored_columns(fam.table))


def _batch_rows(dump, fam):
    return ingest.family_readings(ingest.prepare_records(dump, NOW), fam).select(
        "partition", "offset", *stored_columns(fam.table))


def _drop_last_commit(spark, checkpoint):
    jvm = spark.sparkContext._jvm
    commits = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    last = max((s.getPath() for s in fs.listStatus(commits) if s.getPath().getName().isdigit()),
               key=lambda p: int(p.getName()))
    fs.delete(last, False)


@pytest.fixture(scope="module")
def dump(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/envelopes.parquet")


def test_stream_equals_batch_across_restart_and_replay(spark, dump):
    base = run_dir(spark, "stream-test")
    source, out = f"{base}/topic", f"{base}/ingest"
    parts = dump.withColumn("_half", (F.col("offset") % 2).cast("int"))
    parts.where("_half = 0").drop("_half").repartition(3).write.parquet(f"{source}/half=0")

    def run():
        stream = read_envelope_stream(spark, source, max_files_per_trigger=1)
        start_family_ingest(stream, out, FAMILIES, NOW).awaitTermination()

    run()
    first = {f.name: _stored(spark, out, f).count() for f in FAMILIES}
    parts.where("_half = 1").drop("_half").repartition(2).write.parquet(f"{source}/half=1")
    run()
    _drop_last_commit(spark, checkpoint_path(out))
    run()  # replays the last batch under the same id
    for fam in FAMILIES:
        assert as_bag(_stored(spark, out, fam).collect()) == as_bag(_batch_rows(dump, fam).collect()), fam.name
        assert first[fam.name] < _stored(spark, out, fam).count()
    counts = spark.read.parquet(f"{out}/batch_counts").groupBy("family").agg(F.sum("n").alias("n")).collect()
    assert {r["family"]: r["n"] for r in counts} == {f.name: _batch_rows(dump, f).count() for f in FAMILIES}
    ids = spark.read.parquet(f"{out}/{WS302.table}").select("id")
    assert ids.distinct().count() == ids.count()


def test_running_figures_equal_batch_figures(spark, sf0001):
    base = run_dir(spark, "running")
    sound = stream_table(spark, f"{sf0001}/ws302_sonido.parquet")
    agg.start_complete(agg.running_hourly_profile(sound), f"{base}/hourly", f"{base}/cp").awaitTermination()
    from telemetra.operators.aggregates import hourly_profile

    batch = hourly_profile(spark.read.parquet(f"{sf0001}/ws302_sonido.parquet"), "LAeq")
    got = spark.read.parquet(f"{base}/hourly").select("hour", "mean_value", "readings")
    assert as_bag(got.collect()) == as_bag(batch.collect())


def test_text_topic_round_trip(spark, sf0001):
    from telemetra.plans.exports import publish_export

    base = run_dir(spark, f"text-{uuid.uuid4().hex[:6]}")
    export = spark.read.parquet(f"{sf0001}/ws302_export.parquet")
    counts = publish_export(export, WS302, f"{base}/topic", NOW)
    assert counts["rows_sent"] == counts["rows_kept"] <= counts["rows_read"] == export.count()
    start_family_ingest(read_envelope_stream(spark, f"{base}/topic", fmt="text"), f"{base}/ingest",
                        (WS302,), NOW).awaitTermination()
    assert spark.read.parquet(f"{base}/ingest/{WS302.table}").count() > 0


def test_default_time_is_one_clock_per_batch(spark):
    # Made-up topic records: two sound readings without a time, one with.
    records = [
        '{"deviceInfo": {"deviceName": "ws-a", "tags": {"Address": "a"}}, "object": {"LAeq": "50"}}',
        '{"deviceInfo": {"deviceName": "ws-b", "tags": {"Address": "b"}}, "object": {"LAeq": "61"}}',
        '{"time": "2024-11-01T10:00:00Z", "deviceInfo": {"deviceName": "ws-c"}, "object": {"LAeq": "70"}}',
    ]
    base = run_dir(spark, "clock")
    spark.createDataFrame([(r, 0, i) for i, r in enumerate(records)], "value string, partition int, offset long") \
        .repartition(3).write.parquet(f"{base}/topic")
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    start_family_ingest(read_envelope_stream(spark, f"{base}/topic"), f"{base}/ingest", (WS302,)).awaitTermination()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stored = {r["offset"]: r["time"] for r in spark.read.parquet(f"{base}/ingest/{WS302.table}").collect()}
    docs = spark.read.parquet(f"{base}/ingest/documents").select(
        "offset", parse_iso_time(F.get_json_object("doc", "$.time")).alias("time")).collect()
    assert stored[2] == dt.datetime(2024, 11, 1, 10)
    assert stored[0] == stored[1]
    assert before - dt.timedelta(seconds=1) <= stored[0] <= after + dt.timedelta(seconds=1)
    assert {r["offset"]: r["time"] for r in docs} == stored


@pytest.mark.parametrize("handler", [ClassifiedIngest, FamilyIngest])
def test_kept_batch_holds_only_what_is_stored(spark, monkeypatch, handler):
    """Made-up sound readings, each with 6 kB under a key that no table has."""
    value = F.format_string('{"time": "2024-11-01T10:00:00Z", "object": {"LAeq": "50"}, "log": "%s"}', F.repeat(F.sha2(F.col("id").cast("string"), 256), F.lit(100)))
    batch = spark.range(300).select(value.alias("value"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    kept = []

    def write(*args):
        kept.append(sum(r.memSize() + r.diskSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()))
        write_batch(*args)

    write_batch = batches.write_batch
    monkeypatch.setattr(batches, "write_batch", write)
    spark.catalog.clearCache()
    out = run_dir(spark, "kept")
    handler(out)(batch, 0)
    assert 0 < max(kept) < 300 * 1500
    assert spark.read.parquet(f"{out}/{WS302.table}").count() == spark.read.parquet(f"{out}/documents").count() == 300
