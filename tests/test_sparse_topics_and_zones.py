"""Topics that leave some outputs without rows, and times that must not depend on the process's zone."""

import datetime as dt
import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from telemetra.operators.envelope import decode_envelopes, decode_typed
from telemetra.operators.ingest import all_documents, prepare_records
from telemetra.streaming.sources import TOPIC_SCHEMA

GOOD = b'{"time":"2024-11-03T05:00:00Z","deviceInfo":{"deviceName":"d1"},"object":{"distance":5,"status":"ok"}}'


def write_topic(spark, folder, values):
    rows = [(None, v, "t", 0, i, dt.datetime(2024, 11, 3), 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{folder}/envelopes.parquet")
    return str(folder)


def test_single_quoted_text_is_not_json(spark):
    df = spark.createDataFrame([("{'a':'1'}",), ('{"a":"1"}',)], "value string")
    assert [r["ok"] for r in decode_envelopes(df).collect()] == [False, True]
    assert decode_typed(df).count() == 1


def test_numbers_keep_their_literal(spark):
    """Also in nested text, beside digits in strings and in long values; broken numbers stay broken."""
    long = 'say "1" \\ 2: 3.0, ' * 20_000
    values = [
        r'{"time":1.10,"object":{"co2":1E3,"distance":-0.12345678901234567890123,"status":"a\":5.0","LAeq":[1.0,{"x":2.50}]},"n":'
        + json.dumps(long) + "}",
        '{"object":{"co2":01}}', '{"object":{"co2":1.}}', '{"object":{"co2":5}} 6.0 "', "7",
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    rows = decode_envelopes(df).orderBy("i").collect()
    assert [r["ok"] for r in rows] == [True, False, False, True, False]
    first = {"co2": "1E3", "distance": "-0.12345678901234567890123", "status": 'a":5.0', "LAeq": '[1.0,{"x":2.50}]'}
    assert rows[0]["obj"] == first and rows[0]["top"]["time"] == "1.10" and rows[3]["obj"] == {"co2": "5"}
    assert rows[0]["top"]["n"] == long and '"co2":1E3' in rows[0]["top"]["object"]
    typed = decode_typed(df).orderBy("i").collect()
    assert [r["i"] for r in typed] == [0, 3] and typed[0]["time"] == "1.10"
    assert {k: typed[0][k] for k in first} == first


def test_a_record_of_two_families_gives_two_documents_in_one_pass(spark):
    both = '{"time":"2024-11-03T05:00:00Z","object":{"distance":5.0,"status":"ok","LAeq":60}}'
    prepared = prepare_records(spark.createDataFrame([(both,), ("{",)], "value string"))
    made = all_documents(prepared, 3)
    assert [(r["tipo"], json.loads(r["doc"]).get("distance")) for r in made.orderBy("tipo").collect()] == [("EM310", "5.0"), ("WS302", None)]
    assert made._jdf.queryExecution().executedPlan().toString().count("from_json") == 4  # one for each level


IN_NEW_YORK = """
from pyspark.sql import SparkSession, functions as F
import datetime as dt
from telemetra.operators.readings import filter_time_range, latest_readings
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
rows = spark.range(600).select("id", F.timestamp_seconds(F.lit(1730602800) + F.col("id") * 60).alias("time"))
print("counts", *(latest_readings(rows, n).count() for n in (450, 480)), filter_time_range(rows, dt.datetime(2024, 11, 3, 5), dt.datetime(2024, 11, 3, 6)).count())
"""


def test_zone_of_the_process_does_not_matter():
    """One row a minute over the night on which New York repeats an hour."""
    env = os.environ | {"TZ": "America/New_York", "PYTHONPATH": str(Path(__file__).parents[1])}
    done = subprocess.run([sys.executable, "-c", IN_NEW_YORK], env=env, capture_output=True, text=True, timeout=120)
    assert "counts 450 480 61" in done.stdout, done.stderr[-2000:]
