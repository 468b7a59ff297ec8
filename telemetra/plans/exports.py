"""Jobs over the family CSV exports: read, clean, publish, audit and backfill.

An export table here is the CSV as read by header with every column as
text (``sources.exports.read_export`` reads the files themselves).  The
publish jobs turn each kept row into one JSON envelope and write it to the
topic (a folder of text lines offline, a Kafka topic through ``fmt``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from telemetra.families import BY_EXPORT, EM310, EM500, FAMILIES, WS302, Family
from telemetra.functions.timeparse import parse_iso_time
from telemetra.operators.publish import encode_rows, envelopes_from_export
from telemetra.session import read_table, run_dir, table_path, use_utc
from telemetra.sources import exports as src
from telemetra.sources.writers import publish_messages
from telemetra.streaming.ingest import FILES_PER_BATCH, ExportIngest, read_output, run_all_to_end
from telemetra.streaming.sources import stream_table

log = logging.getLogger(__name__)

def _export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, table)


def read_export(spark: SparkSession, data_dir: str, table: str = "em310_export") -> DataFrame:
    """Every row and column of an export as text, NA tokens turned into nulls."""
    return src.null_na_tokens(_export(spark, data_dir, table))


def drop_blank_rows(spark: SparkSession, data_dir: str, table: str = "em500_export") -> DataFrame:
    """Export rows that hold a value in at least one column, cells unchanged."""
    return src.drop_blank_rows(_export(spark, data_dir, table))


def select_family_columns(spark: SparkSession, data_dir: str, table: str = "ws302_export") -> DataFrame:
    """Only the family's whitelisted columns that the export has."""
    return src.select_family_columns(_export(spark, data_dir, table), BY_EXPORT[table])


def parse_event_time(spark: SparkSession, data_dir: str, table: str = "em310_export") -> DataFrame:
    """Event-time text of every export row parsed to a UTC timestamp."""
    df = _export(spark, data_dir, table)
    t = parse_iso_time(F.col("time"))
    return df.select(
        F.col("time").alias("time_text"), t.alias("time"), F.date_trunc("second", t).alias("time_seconds"),
    )


def flag_air_devices(spark: SparkSession, data_dir: str, table: str = "em500_export") -> DataFrame:
    """Device names upper-cased and flagged when they name an air-quality sensor."""
    df = _export(spark, data_dir, table)
    upper = F.upper(F.col("device_name"))
    return df.select(
        "device_name", upper.alias("upper_name"),
        F.coalesce(upper.startswith("EMS-"), F.lit(False)).alias("is_air"),
    )


# --- publishing -------------------------------------------------------------

def publish_export(export: DataFrame, family: Family, target: str, now=None, object_nulls: str | None = None,
                   fmt: str = "text", options: dict | None = None) -> dict:
    """Publish one export as envelopes and return the run's counts.

    Counts are gathered while writing (one pass): rows read, rows kept
    after blank-row removal and envelopes sent (one per kept row).
    """
    present = F.coalesce(*[F.when(~F.col(f"`{c}`").isin(*src.NA_TOKENS), F.lit(1)) for c in export.columns])
    obs = Observation(f"publish_{family.name}")
    observed = export.observe(
        obs, F.count(F.lit(1)).alias("rows_read"), F.count(present).alias("rows_kept"),
    )
    missing = src.missing_columns(export, family)
    if missing:
        log.warning("%s export lacks whitelist columns: %s", family.name, ", ".join(missing))
    envelopes = envelopes_from_export(observed, family, now, object_nulls)
    if fmt == "parquet":
        envelopes = envelopes.select(F.lit(family.name).alias("key"), "value")
        envelopes.write.mode("append").options(**(options or {})).parquet(target)
    else:
        publish_messages(envelopes, target, fmt, options)
    counts = dict(obs.get)
    counts["rows_sent"] = counts["rows_kept"]
    counts["missing_columns"] = missing
    log.info("%s: read %d, kept %d, sent %d", family.name, counts["rows_read"], counts["rows_kept"], counts["rows_sent"])
    return counts


def _publish_one(spark: SparkSession, data_dir: str, family: Family, now) -> DataFrame:
    target = f"{run_dir(spark, 'topic')}/{family.name.lower()}"
    publish_export(_export(spark, data_dir, family.export), family, target, now)
    return spark.read.text(target)


def publish_em310_export(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """EM310 export to envelopes (missing cells omitted), written to the topic and read back."""
    return _publish_one(spark, data_dir, EM310, now)


def publish_em500_export(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """EM500 export to envelopes (object always present, missing cells as null)."""
    return _publish_one(spark, data_dir, EM500, now)


def publish_ws302_export(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """WS302 export to envelopes (missing object cells as null when object has any)."""
    return _publish_one(spark, data_dir, WS302, now)


# Null handling of the all-family publisher: object cells as JSON null for
# every family; object forced to exist for EM500 only.
ALL_EXPORTS_NULLS = {"EM310": "null", "EM500": "forced", "WS302": "null"}


def publish_all_exports(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Publish the three exports to one topic, keyed by family; a missing export is skipped.

    Returns (family, value) read back from the topic.  Per-file counts and
    run totals are logged.
    """
    use_utc(spark)
    target = f"{run_dir(spark, 'topic')}/all"
    totals = {"rows_read": 0, "rows_sent": 0}
    for fam in FAMILIES:
        try:
            export = read_table(spark, data_dir, fam.export)
        except Exception as exc:  # an absent export file is skipped, like an absent CSV
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            log.warning("no %s export at %s; skipped", fam.name, table_path(data_dir, fam.export))
            continue
        counts = publish_export(export, fam, target, now, ALL_EXPORTS_NULLS[fam.name], fmt="parquet")
        totals["rows_read"] += counts["rows_read"]
        totals["rows_sent"] += counts["rows_sent"]
    log.info("all exports: read %d, sent %d", totals["rows_read"], totals["rows_sent"])
    return spark.read.parquet(target).select(F.col("key").alias("family"), "value")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: rows read, kept, sent and whitelist columns missing, plus an ALL row.

    One pass: the three exports are reduced to a kept flag per row, stacked,
    and rolled up by file, so the total row costs no extra scan.  Each export
    adds one entry that counts for nothing, so one without rows is listed too.
    """
    use_utc(spark)
    flags = None
    missing = {}
    for fam in FAMILIES:
        export = read_table(spark, data_dir, fam.export)
        missing[fam.export] = src.missing_columns(export, fam)
        present = F.coalesce(*[F.when(~F.col(f"`{c}`").isin(*src.NA_TOKENS), F.lit(1)) for c in export.columns])
        part = export.select(F.lit(fam.export).alias("file"), present.isNotNull().alias("kept"))
        flags = part if flags is None else flags.unionByName(part)
    listed = spark.createDataFrame([(name, None) for name in missing], "file string, kept boolean")
    rolled = flags.unionByName(listed).rollup("file").agg(
        F.count("kept").alias("rows_read"), F.count_if("kept").alias("rows_kept"),
    )
    family = F.lit(None).cast("string")
    lacking = F.array().cast("array<string>")
    for name, cols in missing.items():
        family = F.when(F.col("file") == name, BY_EXPORT[name].name).otherwise(family)
        arr = F.array(*[F.lit(c) for c in cols]).cast("array<string>") if cols else F.array().cast("array<string>")
        lacking = F.when(F.col("file") == name, arr).otherwise(lacking)
    return rolled.select(
        F.coalesce(F.col("file"), F.lit("ALL")).alias("file"), family.alias("family"),
        F.col("rows_read"), F.col("rows_kept"), F.col("rows_kept").alias("rows_sent"),
        lacking.alias("missing_columns"),
    )


# --- backfill ---------------------------------------------------------------

def _stored_text_fields(family: Family) -> tuple:
    if family is EM500:
        return tuple(c for m in family.measures for c in (m, f"{m}_status"))
    return (*family.measures, "status")


def backfill_tables_from_exports(spark: SparkSession, data_dir: str, now=None,
                                 files_per_batch: int = FILES_PER_BATCH, out_dir: str | None = None) -> DataFrame:
    """Load the three exports into the family tables and documents, as publishing then ingesting would.

    Each export is read as a file stream in bounded micro-batches, the three
    streams side by side; every row becomes its publisher envelope and goes
    through its family's ingest rule only.  Outputs go under one folder per family in ``out_dir``, by default a
    fresh folder of the shared work folder; a call with the folder of an earlier one goes on where that stopped.
    Returns the stored readings as (family, time, device_name, Address, Location, measures), read back from the
    tables, and logs per-file counts.
    """
    use_utc(spark)
    out_dir = out_dir or run_dir(spark, "backfill")
    folders = {fam.name: f"{out_dir}/{fam.name.lower()}" for fam in FAMILIES}
    run_all_to_end([
        (stream_table(spark, table_path(data_dir, fam.export), max_files_per_trigger=files_per_batch),
         ExportIngest(folders[fam.name], fam, now), folders[fam.name])
        for fam in FAMILIES
    ])
    parts = []
    for fam in FAMILIES:
        folder = folders[fam.name]
        stored = read_output(spark, folder, fam.table)
        counts = read_output(spark, folder, "batch_counts").agg(F.sum("n")).first()[0] or 0
        log.info("%s: %d readings stored", fam.export, counts)
        pairs = []
        for f in _stored_text_fields(fam):
            pairs += [F.lit(f), F.col(f)]
        parts.append(stored.select(
            F.lit(fam.name).alias("family"), "time",
            F.col(fam.identity_column).alias("device_name"), "Address", "Location",
            F.create_map(*pairs).alias("measures"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Header path of each stored buried-sensor column in an envelope.
EM310_PATHS = {
    "device_name": "deviceInfo.deviceName",
    "Address": "deviceInfo.tags.Address",
    "Location": "deviceInfo.tags.Location",
    "distance": "object.distance",
    "status": "object.status",
}


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored buried-sensor row serialised back to one compact JSON envelope."""
    return encode_rows(_export(spark, data_dir, "em310_soterrados"), EM310_PATHS)
