"""Family CSV exports: reading, blank-row removal, whitelists and discovery.

Exports are read by header with every column as text.  Cells equal to one of
the missing-value tokens become null; surrounding spaces are kept, so
``' NaN'`` stays text.  Dotted CSV headers (``deviceInfo.tags.Address``) and
snake-case names (``address``) are both understood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.families import BY_NAME, FAMILIES, NA_TOKENS, Family, export_name, header_path


def _q(name: str):
    """Column reference that tolerates dots in the name."""
    return F.col(f"`{name}`")


def null_na_tokens(df: DataFrame) -> DataFrame:
    """Turn cells that are NA tokens into nulls; other text is untouched."""
    return df.select(*[
        F.when(~_q(c).isin(*NA_TOKENS), _q(c)).alias(c) for c in df.columns
    ])


def read_export(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read one family export with every column as text and NA tokens as null.

    CSV files are read by header without type inference (an explicit schema
    would bind by position).  Multi-line cells are not enabled, so large
    files stay splittable.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
        raw = raw.select(*[_q(c).cast("string").alias(c) for c in raw.columns])
    return null_na_tokens(raw)


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows missing (null or an NA token) in every column of the file.

    Columns outside the family whitelist count too, so a row holding only a
    frame counter survives.
    """
    present = [F.when(~_q(c).isin(*NA_TOKENS), F.lit(1)) for c in df.columns]
    return df.where(F.coalesce(*present).isNotNull())


def whitelist_columns(df: DataFrame, family: Family) -> list[str]:
    paths = set(family.export_whitelist)
    return [c for c in df.columns if header_path(c) in paths]


def missing_columns(df: DataFrame, family: Family) -> list[str]:
    """Whitelist columns the file lacks, sorted, named as the file names its columns.

    Files with dotted headers get header paths, snake-case files snake-case names.
    """
    have = {header_path(c) for c in df.columns}
    dotted = any("." in c for c in df.columns)
    lacking = [p for p in family.export_whitelist if p not in have]
    return sorted(lacking if dotted else [export_name(p) for p in lacking])


def select_family_columns(df: DataFrame, family: Family) -> DataFrame:
    """Keep only whitelisted columns that the file has, values unchanged."""
    return df.select(*[_q(c) for c in whitelist_columns(df, family)])


def discover_exports(spark: SparkSession, root: str, names: dict[str, str] | None = None) -> DataFrame:
    """Find export files by exact (case-sensitive) name anywhere under ``root``.

    ``names`` maps file name to family; by default the three families' file
    names.  Returns one row per matching file: file_name, family, rows (0 for
    a file that holds only its header).  A glob filter on the exact name keeps
    other files from being opened.
    """
    names = names or {f.file_name: f.name for f in FAMILIES}
    out = None
    for file_name, family in names.items():
        escaped = "".join(f"[{ch}]" if ch in "[]*?{}\\" else ch for ch in file_name)

        def files(reader):
            found = reader.option("recursiveFileLookup", True).option("pathGlobFilter", escaped).load(root)
            return found.select(F.col("_metadata.file_path").alias("path"))

        # Only the listing is needed of the first, only the number of rows of the second.
        listed = files(spark.read.format("binaryFile"))
        rows = files(spark.read.format("csv").schema("cell string").option("header", True)).groupBy("path").count()
        counted = listed.join(rows, "path", "left").select(
            F.lit(file_name).alias("file_name"), F.lit(family).alias("family"),
            F.coalesce("count", F.lit(0)).cast("long").alias("rows"), "path",
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def family_of(name: str) -> Family:
    return BY_NAME[name]
