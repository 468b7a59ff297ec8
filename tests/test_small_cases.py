"""Small hand-checked cases for the column functions and analytics.

Inputs are made up for these tests and built in place; odd rows (blank,
NaN, hex, commas, spaces) are included on purpose.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra.functions.bands import noise_band
from telemetra.functions.calendar import calendar_parts
from telemetra.functions.numeric import numeric
from telemetra.functions.timeparse import parse_iso_time
from telemetra.operators import aggregates as agg
from telemetra.operators import distribution as dist
from telemetra.operators import reshape
from telemetra.operators.readings import filter_time_range, newest_first
from telemetra.operators.rolling import moving_mean

T0 = dt.datetime(2024, 11, 4, 10, 0, 0)


def _texts(spark, values, name="x"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id bigint, {name} string")


def test_numeric_accepts_plain_decimals_only(spark):
    values = ["12.5", "1e3", " 12 ", "", "null", "NaN", "1d", "1,5", "0x1p3", "inf", "-0.5", ".5", "1e999", None]
    got = [r[0] for r in _texts(spark, values).select(numeric("x")).orderBy(F.monotonically_increasing_id()).collect()]
    assert got == [12.5, 1000.0, 12.0, None, None, None, None, None, None, None, -0.5, 0.5, None, None]


def test_event_time_parsing_and_calendar(spark):
    values = ["2024-11-04T22:00:00-04:00", "2024-11-04T10:00:00.123456789+00:00", "2024-11-04 10:00:00",
              "2024-11-31T00:00:00Z", "ayer", None, "2024-11-04T10:00:00.5Z"]
    df = _texts(spark, values).select("id", parse_iso_time("x").alias("time"))
    got = {r["id"]: r["time"] for r in df.collect()}
    assert got[0] == dt.datetime(2024, 11, 5, 2, 0, 0)
    assert got[1] == dt.datetime(2024, 11, 4, 10, 0, 0, 123456)
    assert got[2] == dt.datetime(2024, 11, 4, 10, 0, 0)
    assert got[3] is None and got[4] is None and got[5] is None
    assert got[6] == dt.datetime(2024, 11, 4, 10, 0, 0, 500000)
    parts = calendar_parts(df.where(F.col("id") == 0)).first()
    assert (parts["weekday"], parts["hour"], parts["day_name"]) == (1, 2, "Tuesday")


def test_noise_band_edges(spark):
    df = spark.createDataFrame([(v,) for v in (54.99, 55.0, 69.99, 70.0, 84.99, 85.0)], "v double")
    got = [r[0] for r in df.select(noise_band("v")).collect()]
    assert got == ["Bajo", "Moderado", "Moderado", "Alto", "Alto", "Muy Alto"]


def _readings(spark, values, keys=None):
    rows = [(i + 1, T0 + dt.timedelta(minutes=i), (keys[i] if keys else "a"), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id bigint, time timestamp, Address string, LAeq string")


def test_moving_average_both_orders(spark):
    values = spark.createDataFrame(
        [(i, T0 + dt.timedelta(minutes=i), float(i)) for i in range(1, 13)], "id bigint, time timestamp, value double"
    )
    # Small blocks force rows to be copied across block edges.
    newest = {r["id"]: r["moving_avg"] for r in moving_mean(values, "value", newest_first(), block_rows=10).collect()}
    assert (newest[1], newest[2], newest[3]) == (5.5, 6.5, 7.5)
    assert all(newest[i] is None for i in range(4, 13))
    oldest = {r["id"]: r["moving_avg"] for r in
              moving_mean(values, "value", [F.asc("time"), F.asc("id")], block_rows=10).collect()}
    assert (oldest[10], oldest[11], oldest[12]) == (5.5, 6.5, 7.5)
    assert all(oldest[i] is None for i in range(1, 10))


def test_moving_average_matches_pandas_across_many_blocks(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(7)
    n = 2_000
    vals = rng.normal(50, 10, n).round(1)
    # Repeated times: the id breaks ties.
    times = [T0 + dt.timedelta(seconds=int(s)) for s in rng.integers(0, 500, n)]
    df = spark.createDataFrame([(i, times[i], float(vals[i])) for i in range(n)], "id bigint, time timestamp, value double")
    got = {r["id"]: r["moving_avg"] for r in moving_mean(df, "value", newest_first(), block_rows=64).collect()}
    frame = pd.DataFrame({"id": range(n), "time": times, "value": vals}).sort_values(["time", "id"], ascending=False)
    expected = frame["value"].rolling(10).mean()
    for i, e in zip(frame["id"], expected):
        assert (got[i] is None) if np.isnan(e) else got[i] == pytest.approx(e)


def test_describe_uses_type7_quantiles(spark):
    stats = dist.describe_measure(_readings(spark, ["1", "2", "3", "4", "err"]), "LAeq").first()
    assert (stats["q25"], stats["median"], stats["q75"], stats["count"]) == (1.75, 2.5, 3.25, 4)


def test_box_uses_type5_quartiles_and_whiskers(spark):
    df = _readings(spark, ["1", "2", "3", "4", "5", "6", "7", "100", "NaN"])
    row = dist.box_by_group(df, "Address", "LAeq").first()
    assert (row["q1"], row["median"], row["q3"]) == (2.5, 4.5, 6.5)
    assert (row["lower_whisker"], row["upper_whisker"], row["outliers"], row["readings"]) == (1.0, 7.0, 1, 8)
    outliers = dist.box_outliers(df, "Address", "LAeq").collect()
    assert [(r["id"], r["value"]) for r in outliers] == [(8, 100.0)]


def test_box_overall_on_empty_input_keeps_one_row(spark):
    row = dist.box_overall(_readings(spark, ["err", None]), "LAeq").collect()
    assert len(row) == 1 and row[0]["readings"] == 0 and row[0]["q1"] is None


def test_headline_figures(spark):
    air = spark.createDataFrame([("400", "x"), ("410", None)], "co2 string, pressure string")
    for m in ("temperature", "humidity"):
        air = air.withColumn(m, F.lit(None).cast("string"))
    row = agg.air_kpis(air).first()
    assert row["mean_co2"] == 405.0 and row["mean_pressure"] == 0.0
    dist_rows = spark.createDataFrame([("10",), ("err",), ("30",)], "distance string")
    k = agg.distance_kpis(dist_rows).first()
    assert (k["mean_distance"], k["max_distance"], k["readings"]) == (20.0, 30.0, 3)


def test_mean_by_group_keeps_empty_and_drops_null_keys(spark):
    df = spark.createDataFrame([("a", "1"), (None, "2"), ("", "3")], "Address string, LAeq string")
    rows = agg.mean_by_group(df, "Address", "LAeq", "mean_laeq").collect()
    assert [(r["Address"], r["mean_laeq"]) for r in rows] == [("", 3.0), ("a", 1.0)]


def test_heat_map_grid(spark):
    monday = dt.datetime(2024, 11, 4, 10, 15)
    df = spark.createDataFrame([(1, monday, "60")], "id bigint, time timestamp, LAeq string")
    grid = agg.weekday_hour_grid(df, "LAeq").collect()
    assert len(grid) == 24 and len(grid[0]) == 8
    set_cells = [(r["hour"], k) for r in grid for k, v in r.asDict().items() if k != "hour" and v is not None]
    assert set_cells == [(10, "Lunes")]


def test_time_range_end_date_means_midnight(spark):
    day = dt.datetime(2024, 11, 5)
    df = spark.createDataFrame([(1, day), (2, day + dt.timedelta(seconds=1)), (3, None)], "id bigint, time timestamp")
    kept = [r["id"] for r in filter_time_range(df, None, dt.date(2024, 11, 5)).collect()]
    assert kept == [1]


def test_long_format_counts_every_cell(spark):
    df = spark.createDataFrame(
        [(1, T0, "d", "1", None, T0), (2, T0, "e", "2", "ok", T0)],
        "id bigint, time timestamp, device_name string, distance string, status string, created_at timestamp",
    )
    long = reshape.to_long(df).collect()
    assert len(long) == 12
    cells = {(r["id"], r["variable"]): r["valor"] for r in long}
    assert cells[(1, "status")] is None and cells[(1, "time")] == "2024-11-04 10:00:00"
    no_name = reshape.to_long(df.drop("device_name")).collect()
    assert {r["device_name"] for r in no_name} == {"N/A"}
    frac = spark.createDataFrame([(3, T0 + dt.timedelta(microseconds=500000))], "id bigint, time timestamp")
    assert {r["variable"]: r["valor"] for r in reshape.to_long(frac).collect()}["time"] == "2024-11-04 10:00:00.500000"


def test_table_counts_keep_empty_tables(spark):
    full = spark.range(3)
    empty = spark.range(0)
    rows = {r["tabla"]: r["count"] for r in reshape.table_counts({"a": full, "b": empty, "c": full}).collect()}
    assert rows == {"a": 3, "b": 0, "c": 3}


def test_hot_group_box_and_describe_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    # One address holds a third of the readings, each with its own value.
    hot = rng.normal(60, 8, 3000).round(3)
    cold = {f"site-{i}": rng.normal(50 + i, 5, 300).round(1) for i in range(20)}
    rows = [("hot", f"{v}") for v in hot] + [(k, f" {v} ") for k, vs in cold.items() for v in vs]
    rows += [("hot", "err"), (None, "50"), ("", "1e3")]
    df = spark.createDataFrame(rows, "Address string, LAeq string").repartition(16)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        boxes = {r["Address"]: r for r in dist.box_by_group(df, "Address", "LAeq").collect()}
        summary = dist.describe_measure(df, "LAeq").first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for key, values in [("hot", hot), ("site-3", cold["site-3"])]:
        q1, med, q3 = np.percentile(values, [25, 50, 75], method="hazen")
        row = boxes[key]
        assert (row["q1"], row["median"], row["q3"]) == pytest.approx((q1, med, q3))
        iqr = q3 - q1
        inside = values[(values >= q1 - 1.5 * iqr) & (values <= q3 + 1.5 * iqr)]
        assert (row["lower_whisker"], row["upper_whisker"]) == pytest.approx((inside.min(), inside.max()))
        assert row["outliers"] == len(values) - len(inside) and row["readings"] == len(values)
    everything = np.concatenate([hot, *cold.values(), [50.0, 1000.0]])
    assert summary["count"] == len(everything)
    assert (summary["q25"], summary["median"], summary["q75"]) == pytest.approx(
        tuple(np.percentile(everything, [25, 50, 75], method="linear")))
    assert summary["std"] == pytest.approx(np.std(everything, ddof=1))


def test_newest_rows_cut_matches_a_plain_sort(spark, sf001):
    from telemetra.operators.readings import latest_readings

    table = spark.read.parquet(f"{sf001}/ws302_sonido.parquet")
    for n in (1, 57, 1000, 3059, 5000):
        got = [r["id"] for r in latest_readings(table, n).collect()]
        expected = [r["id"] for r in table.orderBy(*newest_first()).limit(n).collect()]
        assert got == expected, n
