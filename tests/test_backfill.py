"""Backfill from exports: the three side-by-side streams store what batch publish-then-ingest stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from telemetra.families import EM500, FAMILIES
from telemetra.operators import ingest
from telemetra.operators.publish import envelopes_from_export
from telemetra.plans.exports import backfill_tables_from_exports
from tests.conftest import as_bag

NOW = dt.datetime(2024, 12, 1)


def _text_fields(fam):
    if fam is EM500:
        return [c for m in fam.measures for c in (m, f"{m}_status")]
    return [*fam.measures, "status"]


def _expected(spark, data_dir, fam):
    export = spark.read.parquet(f"{data_dir}/{fam.export}.parquet")
    prepared = ingest.prepare_records(envelopes_from_export(export, fam, NOW), NOW, families=(fam,))
    rows = ingest.family_readings(prepared, fam)
    return rows.select(
        F.lit(fam.name).alias("family"), "time",
        F.col(fam.identity_column).alias("device_name"), "Address", "Location",
        *[F.col(c) for c in _text_fields(fam)],
    )


def _flat(df, fam):
    return df.where(F.col("family") == fam.name).select(
        "family", "time", "device_name", "Address", "Location",
        *[F.col("measures")[c].alias(c) for c in _text_fields(fam)],
    )


def test_backfill_equals_publish_then_ingest(spark, sf0001):
    got = backfill_tables_from_exports(spark, sf0001, NOW, files_per_batch=1)
    assert got.columns == ["family", "time", "device_name", "Address", "Location", "measures"]
    for fam in FAMILIES:
        expected = _expected(spark, sf0001, fam).collect()
        assert len(expected) > 0
        assert as_bag(_flat(got, fam).collect()) == as_bag(expected)


def test_backfill_on_odd_tables(spark, odd_dir):
    got = backfill_tables_from_exports(spark, odd_dir, NOW)
    for fam in FAMILIES:
        assert as_bag(_flat(got, fam).collect()) == as_bag(_expected(spark, odd_dir, fam).collect())
