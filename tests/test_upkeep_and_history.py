"""Jobs whose result SQL can't state: the hourly history, lost messages and the noise forecast.

The expected readings come from the plain decoder that the topic rules are tested with.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from telemetra.families import FAMILIES
from telemetra.operators import continuity
from telemetra.plans import upkeep
from telemetra.session import run_dir
from telemetra.streaming.jobs import hourly_history_from_topic
from tests.conftest import as_bag
from tests.test_topic_bruteforce import judge

DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
#: Stored columns as the plain decoder returns them.
NAMES = {"EM310": ("time", "device_name", "Address", "Location", "distance"),
         "EM500": ("time", "device_name", "Address", "Location", "co2", None, None, "temperature", None, None, "humidity", None, None, "pressure"),
         "WS302": ("time", "tenant_name", "Address", "Location", "LAeq", "LAI", "LAImax")}


def number(text):
    text = (text or "").strip(" \t\n\x0b\f\r")
    return float(text) if DECIMAL.fullmatch(text) else None


def readings(value):
    """(family, stored columns) of one message, if it gives a time."""
    if b'"time"' not in value:
        return
    found = judge(value.decode())
    for family in found["acc"]:
        row = dict(zip(NAMES[family], found["stored"][family]))
        if row["time"] is not None:
            yield next(f for f in FAMILIES if f.name == family), row


def plain_history(values):
    hours = defaultdict(list)
    for value in set(values):
        for family, row in readings(value):
            for measure in family.measures:
                if (v := number(row[measure])) is not None:
                    source = row["Address" if family.name == "WS302" else "device_name"]
                    hours[family.name, source, row["time"].replace(minute=0, second=0, microsecond=0), measure].append(v)
    return [(*key, len(v), sum(v) / len(v), min(v), max(v)) for key, v in hours.items()]


COLUMNS = ("family", "source", "hour", "measure", "readings", "mean_value", "min_value", "max_value")


def test_history_counts_each_message_once_across_restarts(spark, sf0001, odd_dir):
    """The topic grows between runs, also by messages sent before; a run without news changes nothing."""
    base = run_dir(spark, "growing-topic")
    given = spark.read.parquet(f"{sf0001}/envelopes.parquet")
    parts = [given.where("offset % 3 <> 0"), given.where("offset % 2 = 0"), spark.read.parquet(f"{odd_dir}/envelopes.parquet").limit(2000)]
    sent = []
    for part in [*parts, None]:
        if part is not None:
            part = part.cache()
            part.write.mode("append").parquet(f"{base}/envelopes.parquet")
            sent += [bytes(r.value) for r in part.select("value").collect() if r.value is not None]
        found = hourly_history_from_topic(spark, base, f"{base}/out").select(*COLUMNS)
        assert as_bag(found.collect()) == as_bag(plain_history(sent))


def identity(family, row):
    columns = ("tenant_name", "Address", "Location") if family.name == "WS302" else ("device_name",)
    return (family.table, row["time"].replace(microsecond=0), *(row[c] for c in columns))


@pytest.fixture(scope="module")
def utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lost_messages(spark, sf0001, utc):
    """A third of the stored rows is taken away, as if a database had been down."""
    base = run_dir(spark, "lossy")
    stored = set()
    for family in FAMILIES:
        table = spark.read.parquet(f"{sf0001}/{family.table}.parquet").where("id % 3 <> 0")
        table.write.parquet(f"{base}/{family.table}.parquet")
        stored |= {identity(family, r.asDict()) for r in table.where("time IS NOT NULL").collect()}
    messages = spark.read.parquet(f"{sf0001}/envelopes.parquet").union(spark.read.parquet(f"{sf0001}/envelopes.parquet").limit(50))
    messages.write.parquet(f"{base}/envelopes.parquet")
    want, values = set(), {}
    for m in messages.collect():
        for family, row in readings(bytes(m.value)):
            if row["Address" if family.name == "WS302" else "device_name"] and identity(family, row) not in stored:
                position = (m.topic, m.partition, m.offset)
                want.add((family.table, *position, row["time"]))
                values[position] = bytes(m.value)
    out = run_dir(spark, "resend")
    assert as_bag(upkeep.find_lost_messages(spark, base, out).collect()) == as_bag(want) and want
    again = spark.read.parquet(f"{out}/lost_messages.parquet")
    assert again.columns == messages.columns
    resent = [((m.topic, m.partition, m.offset), bytes(m.value)) for m in again.collect()]
    assert len(resent) == len(values) and dict(resent) == values


def test_rewritten_tables_need_no_second_run(spark, odd_dir, utc):
    for job, settled in ((upkeep.remove_repeated_readings, "copies > 1"), (upkeep.restore_missing_places, "true")):
        out = run_dir(spark, "rewritten")
        changed = job(spark, odd_dir, out)
        assert changed.where(settled).count() > 0
        assert job(spark, out, f"{out}/again").where(settled).count() == 0
        for family in FAMILIES:
            before, after = (spark.read.parquet(f"{d}/{family.table}.parquet") for d in (odd_dir, out))
            assert after.dtypes == before.dtypes
            if settled == "true":
                rest = [c for c in before.columns if c not in ("Address", "Location")]
                assert as_bag(after.select(rest).collect()) == as_bag(before.select(rest).collect())
            else:
                assert after.exceptAll(before).isEmpty() and after.count() == changed.where(F.col("tabla") == family.table).count()


def test_spans_of_a_busy_source_cross_slices(spark):
    """One made-up address sends a third of all levels; its loud spell lasts longer than a slice."""
    start = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    rows = [("busy", at(i), 80.0 if i < 2000 else 60.0) for i in range(0, 3000)]
    rows += [(f"a{i % 40}", at(i // 40 * 60), 75.0) for i in range(6000)]
    levels = spark.createDataFrame(rows, "Address string, time timestamp, level double")
    found = continuity.episodes(levels, "Address", 70.0).collect()
    assert {(r.Address, r.readings) for r in found} == {("busy", 2000), *((f"a{i}", 150) for i in range(40))}
    gaps = continuity.silences(levels, ["Address"], dt.timedelta(minutes=59)).where("silent_until IS NOT NULL")
    assert gaps.count() == 40 * 149


def test_alarms_of_a_busy_source_cross_slices(spark):
    """Values between both limits neither raise nor clear; an alarm may last for days or for good."""
    start = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    rows = [("busy", at(i), 1200.0 if i == 700 else 900.0 if i < 4000 else 700.0) for i in range(5000)]
    rows += [("swings", at(i), 1000.0 if i % 2 else 999.0) for i in range(3000)]
    rows += [("short", at(60 * i), 1500.0 if i % 3 == 0 else 500.0) for i in range(100)]
    rows += [("calm", at(i), 999.0) for i in range(50)]
    found = continuity.alarms(spark.createDataFrame(rows, "device string, time timestamp, level double"), "device", 1000.0, 800.0)
    minutes = lambda c: ((F.unix_micros(c) - int(start.timestamp()) * 10**6) / 60_000_000).cast("int")
    got = sorted(map(tuple, found.select("device", minutes("raised_at"), minutes("cleared_at"), "peak_level").collect()), key=str)
    want = [("busy", 700, 4000, 1200.0), ("swings", 1, None, 1000.0)]
    want += [("short", 180 * i, 180 * i + 60 if i < 33 else None, 1500.0) for i in range(34)]
    assert got == sorted(want, key=str)
