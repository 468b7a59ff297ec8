"""Sinks and the export path: tables, documents, long format, CSV reading and publishing.

Export rows here are made up for the tests, including blank and odd cells.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from telemetra.families import EM310, EM500, WS302
from telemetra.operators.publish import envelopes_from_export
from telemetra.plans.exports import ingest_audit
from telemetra.session import run_dir
from telemetra.sources import exports as src
from telemetra.sources import writers
from telemetra.sources.tables import append_readings, ensure_tables, next_id, stored_columns

NOW = dt.datetime(2024, 12, 1, 8, 30)
NOW_TEXT = "2024-12-01T08:30:00.000000Z"


def test_ensure_tables_creates_only_what_lacks(spark, sf0001):
    root = run_dir(spark, "tables")
    given = spark.read.parquet(f"{sf0001}/em310_soterrados.parquet")
    given.write.parquet(f"{root}/em310_soterrados")
    first = sorted(map(tuple, ensure_tables(spark, root).collect()))
    assert first == sorted(map(tuple, ensure_tables(spark, root).collect()))
    rows = {r[0]: r[2] for r in first}
    assert rows == {"em310_soterrados": given.count(), "em500_co2": 0, "ws302_sonido": 0, "otros": 0}
    for table, columns, _ in first:
        stored = spark.read.parquet(f"{sf0001}/{table}.parquet")
        assert columns == stored.columns
        assert spark.read.parquet(f"{root}/{table}").dtypes == stored.dtypes


def test_append_twice_gives_unique_ids(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/ws302_sonido.parquet").select(*stored_columns("ws302_sonido"))
    path = f"{run_dir(spark, 'append')}/ws302_sonido"
    append_readings(spark, rows, path, "ws302_sonido")
    append_readings(spark, rows, path, "ws302_sonido")
    table = spark.read.parquet(path)
    n = rows.count()
    assert table.count() == 2 * n
    ids = table.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()
    assert tuple(ids) == (1, 2 * n, 2 * n)


def test_next_id_stays_exact_across_marks(spark):
    small = spark.createDataFrame([(f"2024-11-0{i} 00:00:00", f"ws-{i}") for i in range(1, 4)],
                                  "time string, device_name string") \
        .select(F.to_timestamp("time").alias("time"), "device_name")
    rows = small.select(*[F.col(c) if c in small.columns else F.lit(None).cast("string").alias(c)
                          for c in stored_columns("ws302_sonido")])
    path = f"{run_dir(spark, 'marks')}/ws302_sonido"
    assert next_id(spark, path) == 1
    append_readings(spark, rows, path, "ws302_sonido")
    append_readings(spark, rows.limit(0), path, "ws302_sonido")
    assert next_id(spark, path) == 4
    # Another writer appends ids 4..5 without leaving a mark.
    stored = spark.read.parquet(path)
    stored.where(F.col("id") <= 2).withColumn("id", F.col("id") + 3).write.mode("append").parquet(path)
    assert next_id(spark, path) == 6
    append_readings(spark, rows, path, "ws302_sonido")
    ids = sorted(r["id"] for r in spark.read.parquet(path).select("id").collect())
    assert ids == list(range(1, 9))


def test_next_id_search_is_pushed_to_the_scan(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/ws302_sonido.parquet").select(*stored_columns("ws302_sonido"))
    path = f"{run_dir(spark, 'marks-plan')}/ws302_sonido"
    append_readings(spark, rows, path, "ws302_sonido")
    plan = spark.read.parquet(path).where(F.col("id") >= F.lit(7))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id,7)" in plan


def test_export_records_skips_empty_and_keeps_nulls(spark):
    target = f"{run_dir(spark, 'records')}/docs"
    empty = spark.createDataFrame([], "id bigint, time timestamp, Address string")
    assert writers.export_records(empty, target) is False
    assert not os.path.exists(target.removeprefix("file:"))
    df = spark.createDataFrame([(1, NOW, None)], "id bigint, time timestamp, Address string")
    assert writers.export_records(df, target) is True
    doc = json.loads(spark.read.parquet(target).first()["doc"])
    assert doc == {"id": 1, "time": NOW_TEXT, "Address": None}


def test_export_long_appends_every_cell(spark):
    df = spark.createDataFrame([(1, NOW, "ems-1", "400"), (2, None, None, None)],
                               "id bigint, time timestamp, device_name string, co2 string")
    target = f"{run_dir(spark, 'long')}/sensores"
    writers.export_long(spark, df, target)
    writers.export_long(spark, df, target)
    long = spark.read.parquet(target)
    assert long.count() == 16 and long.select("id").distinct().count() == 16
    assert long.where("variable = 'co2' AND valor IS NULL").count() == 2


def _export(spark, rows, columns):
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))


def test_publish_rules_per_family(spark):
    cols = ["time", "device_name", "address", "location", "distance", "status", "f_cnt"]
    df = _export(spark, [
        ("2024-11-04T22:00:00-04:00", "EM310-1", "Calle 1", None, "12.5", None, "1"),
        (None, None, None, None, None, None, "7"),      # only an unlisted column holds a value
        (None, None, None, None, None, None, None),     # blank row
    ], cols)
    values = [json.loads(r["value"]) for r in envelopes_from_export(df, EM310, NOW).collect()]
    assert values == [
        {"time": "2024-11-04T22:00:00-04:00", "deviceInfo": {"deviceName": "EM310-1", "tags": {"Address": "Calle 1"}},
         "object": {"distance": "12.5"}},
        {"time": NOW_TEXT},
    ]
    sound = _export(spark, [("t", "ten", None, None, "50", None, None, None)],
                    ["time", "tenant_name", "address", "location", "laeq", "lai", "lai_max", "status"])
    assert json.loads(envelopes_from_export(sound, WS302, NOW).first()["value"])["object"] == \
        {"LAeq": "50", "LAI": None, "LAImax": None, "status": None}
    air = _export(spark, [("t", "ems-1")], ["time", "device_name"])
    env = json.loads(envelopes_from_export(air, EM500, NOW).first()["value"])
    assert env["object"] == {} and env["deviceInfo"] == {"deviceName": "ems-1"}


def test_csv_export_reading_and_discovery(spark):
    root = run_dir(spark, "csv")
    folder = f"{root}/nested/deeper"
    local = folder.removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    header = "time,deviceInfo.deviceName,deviceInfo.tags.Address,object.distance,object.status\n"
    body = ('2024-11-04 10:00:00,EM310-1," NaN",NaN,ok\n'
            ",,,,\n"
            "2024-11-04 11:00:00,EM310-2,\"Plaza, Norte\",12,#N/A\n")
    for name in (EM310.file_name, EM310.file_name.lower(), EM310.file_name + ".bak"):
        with open(os.path.join(local, name), "w", encoding="utf-8") as f:
            f.write(header + body)
    with open(os.path.join(local, WS302.file_name), "w", encoding="utf-8") as f:
        f.write("time,deviceInfo.tenantName\n")  # an export without readings
    found = sorted((r["file_name"], r["family"], r["rows"]) for r in src.discover_exports(spark, root).collect())
    assert found == [(EM310.file_name, "EM310", 3), (WS302.file_name, "WS302", 0)]
    df = src.read_export(spark, os.path.join(folder, EM310.file_name))
    rows = df.collect()
    assert rows[0]["deviceInfo.tags.Address"] == " NaN" and rows[0]["object.distance"] is None
    assert rows[2]["deviceInfo.tags.Address"] == "Plaza, Norte" and rows[2]["object.status"] is None
    assert src.drop_blank_rows(df).count() == 2
    assert src.missing_columns(df, EM310) == ["deviceInfo.tags.Location"]


def test_audit_lists_exports_without_rows(spark, sf0001):
    root = run_dir(spark, "empty-exports")
    for family in (EM310, EM500, WS302):
        export = spark.read.parquet(f"{sf0001}/{family.export}.parquet")
        (export if family is EM500 else export.limit(0)).write.parquet(f"{root}/{family.export}.parquet")
    found = {r["file"]: (r["family"], r["rows_read"]) for r in ingest_audit(spark, root).collect()}
    n = spark.read.parquet(f"{root}/em500_export.parquet").count()
    assert found == {"em310_export": ("EM310", 0), "em500_export": ("EM500", n), "ws302_export": ("WS302", 0),
                     "ALL": (None, n)}
