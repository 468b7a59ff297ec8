"""Topic records: schemaless decode, routing, flattening and classification.

A record's ``value`` is one UTF-8 JSON envelope::

    {"time": ..., "deviceInfo": {"deviceName" | "tenantName": ...,
     "tags": {"Address": ..., "Location": ...}}, "object": {...}}

Routing and validation depend on which keys are *present*, so each level is
decoded to a ``map<string,string>``: a key holding JSON null stays in the map
with a null value, an absent key does not, and a struct could not tell the two
apart.  Scalars come back as their JSON text (strings unquoted) and nested
objects as JSON text, which the next level decodes in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.families import AIR_MEASURES, SOUND_MEASURES
from telemetra.functions.timeparse import iso_text, moment, parse_iso_time

TEXT_MAP = "map<string,string>"
STRICT = {"allowSingleQuotes": "false"}

# The JSON parser rewrites numbers (1.10 becomes 1.1).  So they are parsed as strings that start with this private-use
# character, which is taken off again afterwards.  Where the text itself holds that character, written out or as an
# escape, it is doubled before and halved after.
MARK = "\ue000"
ESCAPED_MARK = r"(?<!\\)((?:\\\\)*)\\u[eE]000"
MARKED = f'"?{MARK}([-+.0-9eE]++)"?|{MARK}({MARK})'

# A number and all text since the one before; strings are passed over whole, with any digits in them.
NUMBER = (
    r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?![0-9.eE+-])"
)

# Fixed all-text envelope schema: unknown keys are dropped, absent ones are null.
TYPED_SCHEMA = (
    "time string, "
    "deviceInfo struct<deviceName: string, tenantName: string, "
    "tags: struct<Address: string, Location: string>>, "
    "object struct<distance: string, status: string, LAeq: string, LAI: string, LAImax: string, "
    + ", ".join(f"{m}: string, {m}_status: string, {m}_message: string" for m in AIR_MEASURES)
    + ">"
)

FLAT_COLUMNS = (
    "time", "device_name", "tenant_name", "Address", "Location",
    "distance", "status", "co2", "temperature", "humidity", "pressure",
    "LAeq", "LAI", "LAImax",
)


def has_key(m, key: str) -> Column:
    """True when the decoded level holds ``key`` (even with a null value)."""
    col = F.col(m) if isinstance(m, str) else m
    return F.coalesce(F.map_contains_key(col, F.lit(key)), F.lit(False))


def null_key(m, key: str) -> Column:
    """True when ``key`` is present with a JSON null value."""
    col = F.col(m) if isinstance(m, str) else m
    return has_key(col, key) & col[key].isNull()


def text_or_empty(m, key: str) -> Column:
    """The key's text; ``''`` when the key is absent, null when it is JSON null."""
    col = F.col(m) if isinstance(m, str) else m
    return F.when(has_key(col, key), col[key]).otherwise(F.lit(""))


def _emit(df: DataFrame, **cols: Column) -> DataFrame:
    """Add ``cols`` through a one-row generator.

    Catalyst inlines projected expressions into filters it pushes down, which
    would repeat a JSON parse once per use.  Filters on a generator's output
    stay above it, so each parse here runs exactly once per record.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def _mark_numbers(text: Column) -> Column:
    own = text.contains(MARK) | F.lower(text).contains(r"\ue000")
    doubled = F.replace(F.regexp_replace(text, ESCAPED_MARK, f"$1{MARK}"), F.lit(MARK), F.lit(MARK * 2))
    return F.regexp_replace(F.when(own, doubled).otherwise(text), NUMBER, f'$1"{MARK}$2"')


def _literal(text: Column) -> Column:
    """Parsed text with its marked numbers as they were written."""
    return F.when(text.contains(MARK), F.regexp_replace(text, MARKED, "$1$2")).otherwise(text)


def _literals(level: Column) -> Column:
    keys = F.map_keys(level)
    named = F.when(F.exists(keys, lambda k: k.contains(MARK)), F.transform_keys(level, lambda k, _: _literal(k))).otherwise(level)
    return F.transform_values(named, lambda _, text: _literal(text))


def decode_envelopes(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``ok``, ``top``, ``info``, ``tags`` and ``obj`` (one map per level).

    ``ok`` is true when the value is a JSON object (text after a complete
    object is tolerated).  A level that is absent, null or not an object
    gives a null map.  Numbers keep the form they were written in.  Each level
    is parsed once per record.
    """
    text = _mark_numbers(F.col(value_col).cast("string"))
    level1 = _emit(df, _top=F.from_json(text, TEXT_MAP, STRICT))
    level2 = _emit(level1, _info=F.from_json(F.col("_top")["deviceInfo"], TEXT_MAP, STRICT),
                   _obj=F.from_json(F.col("_top")["object"], TEXT_MAP, STRICT))
    level3 = _emit(level2, _tags=F.from_json(F.col("_info")["tags"], TEXT_MAP, STRICT))
    levels = ("top", "info", "obj", "tags")
    restored = _emit(level3, **{level: _literals(F.col(f"_{level}")) for level in levels})
    return restored.drop(*(f"_{level}" for level in levels)).withColumn("ok", F.col("top").isNotNull())


def _any_key(keys) -> Column:
    out = has_key("obj", keys[0])
    for k in keys[1:]:
        out = out | has_key("obj", k)
    return out


def route_flags(df: DataFrame) -> DataFrame:
    """Add ``is_em310``, ``is_em500``, ``is_ws302`` from key presence in ``object``.

    The three tests are independent: one record may route to several
    families.  EM500 also claims any record whose upper-cased device name
    starts with ``EMS-``.
    """
    air_name = F.coalesce(F.upper(F.col("info")["deviceName"]).startswith("EMS-"), F.lit(False))
    return df.withColumns({
        "is_em310": has_key("obj", "distance"),
        "is_em500": _any_key(AIR_MEASURES) | air_name,
        "is_ws302": _any_key(SOUND_MEASURES),
    })


def event_time(df: DataFrame, now=None) -> DataFrame:
    """Add ``time_text``, ``defaulted``, ``event_time`` and ``time_bad``.

    An absent ``time`` key takes ``now`` (a timestamp; the current time when
    not given), a JSON null stays null, and text that does not parse as
    ISO-8601 marks the record with ``time_bad``.
    """
    now_col = F.current_timestamp() if now is None else moment(now)
    present = has_key("top", "time")
    raw = F.col("top")["time"]
    df = _emit(df, _parsed_time=parse_iso_time(raw))
    parsed = F.col("_parsed_time")
    return df.withColumns({
        "time_text": F.when(present, raw).otherwise(iso_text(now_col)),
        "defaulted": ~present,
        "event_time": F.when(present, parsed).otherwise(now_col),
        "time_bad": present & raw.isNotNull() & parsed.isNull(),
    }).drop("_parsed_time")


def flatten_maps(df: DataFrame) -> DataFrame:
    """Lift the decoded levels to top-level text columns (null where absent)."""
    obj, info, tags = F.col("obj"), F.col("info"), F.col("tags")
    cols = {
        "time": F.col("top")["time"],
        "device_name": info["deviceName"],
        "tenant_name": info["tenantName"],
        "Address": tags["Address"],
        "Location": tags["Location"],
    }
    for k in ("distance", "status", *AIR_MEASURES, *SOUND_MEASURES):
        cols[k] = obj[k]
    return df.withColumns(cols)


def decode_typed(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode with the fixed all-text schema; drop records that are not JSON objects.

    Adds the flat text columns of ``FLAT_COLUMNS`` plus the air statuses and
    messages.  Unknown keys (battery, flat dotted keys) are ignored.
    """
    text = _mark_numbers(F.col(value_col).cast("string"))
    parsed = _emit(df, _env=F.from_json(text, TYPED_SCHEMA, STRICT), _top=F.from_json(text, TEXT_MAP, STRICT)) \
        .where(F.col("_top").isNotNull()).drop("_top")
    env = F.col("_env")
    cols = {
        "time": env["time"],
        "device_name": env["deviceInfo"]["deviceName"],
        "tenant_name": env["deviceInfo"]["tenantName"],
        "Address": env["deviceInfo"]["tags"]["Address"],
        "Location": env["deviceInfo"]["tags"]["Location"],
    }
    for k in ("distance", "status", *AIR_MEASURES, *SOUND_MEASURES):
        cols[k] = env["object"][k]
    for m in AIR_MEASURES:
        cols[f"{m}_status"] = env["object"][f"{m}_status"]
        cols[f"{m}_message"] = env["object"][f"{m}_message"]
    return parsed.withColumns({name: _literal(text) for name, text in cols.items()}).drop("_env")


CLASS_TARGETS = ("em310_soterrados", "em500_co2", "ws302_sonido", "otros")


def classify_first_match(df: DataFrame) -> DataFrame:
    """Add ``target``: the first family whose keys the record carries, else ``otros``.

    Expects ``route_flags`` columns.  No validation is applied.
    """
    return df.withColumn(
        "target",
        F.when(F.col("is_em310"), "em310_soterrados")
        .when(F.col("is_em500"), "em500_co2")
        .when(F.col("is_ws302"), "ws302_sonido")
        .otherwise("otros"),
    )


# Columns each classified target keeps, beyond the common five.
TARGET_COLUMNS = {
    "em310_soterrados": ("distance", "status"),
    "em500_co2": AIR_MEASURES,
    "ws302_sonido": (*SOUND_MEASURES, "status"),
    "otros": (),
}
COMMON_COLUMNS = ("time", "device_name", "tenant_name", "Address", "Location")


def project_for_table(df: DataFrame, target: str) -> DataFrame:
    """Keep the records classified to ``target`` with that table's columns."""
    keep = [c for c in df.columns if c in ("partition", "offset")]
    return df.where(F.col("target") == target).select(*keep, *COMMON_COLUMNS, *TARGET_COLUMNS[target])


def classified_columns(df: DataFrame) -> DataFrame:
    """Null every family column that does not belong to the record's target."""
    cols = {}
    for target, names in TARGET_COLUMNS.items():
        for name in names:
            owners = [t for t, ns in TARGET_COLUMNS.items() if name in ns]
            cols[name] = F.when(F.col("target").isin(*owners), F.col(name))
    return df.withColumns(cols)
