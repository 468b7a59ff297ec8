"""Family acceptance rules, rejection reasons and stored projections.

After ``decode_envelopes``, ``route_flags`` and ``event_time``, each record is
tested against the three family rules independently:

* EM310 stores records with a ``distance`` key whose distance and status are
  both valid;
* EM500 stores routed records with any valid air measure, unless the device
  name is JSON null;
* WS302 stores records with a sound key and any valid sound measure.

A null ``object``, ``deviceInfo`` or ``tags`` level, or event-time text that
does not parse, rejects the record for every family.  A record no family
stores is quarantined with the first reason that fits: ``malformed``,
``null_field``, ``unrouted``, ``invalid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.families import AIR_MEASURES, AIR_TEXT, EM310, EM500, SOUND_MEASURES, WS302, Family
from telemetra.functions.validity import is_valid
from telemetra.operators.envelope import decode_envelopes, event_time, has_key, null_key, route_flags, text_or_empty

REASONS = ("malformed", "null_field", "unrouted", "invalid")
ACCEPT_FLAG = {"EM310": "acc_em310", "EM500": "acc_em500", "WS302": "acc_ws302"}
ROUTE_FLAG = {"EM310": "is_em310", "EM500": "is_em500", "WS302": "is_ws302"}


def _any(cols) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def acceptance(df: DataFrame, families=(EM310, EM500, WS302)) -> DataFrame:
    """Add ``acc_em310``, ``acc_em500``, ``acc_ws302`` and ``reason``.

    ``reason`` is null for a record at least one of ``families`` stores;
    routing and the null-name rule also count only for those families.
    """
    obj = F.col("obj")
    broken_level = null_key("top", "object") | null_key("top", "deviceInfo") | null_key("info", "tags")
    null_air_name = null_key("info", "deviceName")
    base = F.col("ok") & ~broken_level & ~F.col("time_bad")
    acc310 = base & F.col("is_em310") & is_valid(obj["distance"]) & is_valid(obj["status"])
    acc500 = base & F.col("is_em500") & ~null_air_name & _any([is_valid(obj[m]) for m in AIR_MEASURES])
    acc302 = base & F.col("is_ws302") & _any([is_valid(obj[m]) for m in SOUND_MEASURES])
    staged = df.withColumns({"acc_em310": acc310, "acc_em500": acc500, "acc_ws302": acc302})
    names = {f.name for f in families}
    accepted = _any([F.col(ACCEPT_FLAG[n]) for n in ("EM310", "EM500", "WS302") if n in names])
    routed = _any([F.col(ROUTE_FLAG[n]) for n in ("EM310", "EM500", "WS302") if n in names])
    null_field = broken_level
    if "EM500" in names:
        null_field = null_field | (F.col("is_em500") & null_air_name)
    reason = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(~F.col("ok"), "malformed")
        .when(null_field, "null_field")
        .when(~routed, "unrouted")
        .otherwise("invalid")
    )
    return staged.withColumn("reason", reason)


def prepare_records(df: DataFrame, now=None, value_col: str = "value", families=(EM310, EM500, WS302)) -> DataFrame:
    """Decode, route, time-stamp and judge every record of a topic batch."""
    return acceptance(event_time(route_flags(decode_envelopes(df, value_col)), now), families)


def family_columns(family: Family) -> dict:
    """Stored column expressions of a family over a prepared record.

    Absent text becomes ``''`` while an explicit JSON null stays null; absent
    measures are null.  EM500 stores the device name upper-cased.
    """
    obj = F.col("obj")
    cols = {"time": F.col("event_time")}
    if family is EM310:
        cols["device_name"] = text_or_empty("info", "deviceName")
    elif family is EM500:
        cols["device_name"] = F.upper(text_or_empty("info", "deviceName"))
    else:
        cols["tenant_name"] = text_or_empty("info", "tenantName")
    cols["Address"] = text_or_empty("tags", "Address")
    cols["Location"] = text_or_empty("tags", "Location")
    if family is EM310:
        cols["distance"] = obj["distance"]
        cols["status"] = obj["status"]
    elif family is EM500:
        for m in AIR_MEASURES:
            cols[m] = obj[m]
            cols[f"{m}_status"] = text_or_empty("obj", f"{m}_status")
            cols[f"{m}_message"] = text_or_empty("obj", f"{m}_message")
    else:
        for m in SOUND_MEASURES:
            cols[m] = obj[m]
        cols["status"] = text_or_empty("obj", "status")
    return cols


def family_readings(prepared: DataFrame, family: Family, keep=("partition", "offset")) -> DataFrame:
    """The records ``family`` stores, with its stored columns (no id yet)."""
    keep = [c for c in keep if c in prepared.columns]
    cols = family_columns(family)
    return prepared.where(F.col(ACCEPT_FLAG[family.name])).select(
        *keep, *[e.alias(n) for n, e in cols.items()]
    )


def rejected_records(prepared: DataFrame, position=("partition", "offset")) -> DataFrame:
    """Records no family stores: source position, value text and reason."""
    return prepared.where(F.col("reason").isNotNull()).select(
        *position, F.col("value").cast("string").alias("value"), "reason"
    )


def document_columns(family: Family) -> dict:
    """Optional document fields: present only when non-empty (names, tags, WS302
    status) or valid (measures, EM310 status).  Zeros are kept."""
    obj = F.col("obj")
    names = family_columns(family)

    def non_empty(c: Column) -> Column:
        return F.when(c != "", c)

    fields = {}
    fields[family.identity_column] = non_empty(names[family.identity_column])
    fields["Address"] = non_empty(names["Address"])
    fields["Location"] = non_empty(names["Location"])
    if family is EM310:
        for k in ("distance", "status"):
            fields[k] = F.when(is_valid(obj[k]), obj[k])
    elif family is EM500:
        for m in AIR_MEASURES:
            fields[m] = F.when(is_valid(obj[m]), obj[m])
    else:
        for m in SOUND_MEASURES:
            fields[m] = F.when(is_valid(obj[m]), obj[m])
        fields["status"] = non_empty(names["status"])
    return fields


def _documents_of_record(families, batch_id) -> Column:
    """The documents of one record as an array of (tipo, doc)."""
    made = []
    for family in families:
        fields = [F.lit(family.name).alias("tipo"), F.col("time_text").alias("time"),
                  F.lit(batch_id).cast("long").alias("batch_id")]
        fields += [e.alias(n) for n, e in document_columns(family).items()]
        doc = F.struct(F.lit(family.name).alias("tipo"), F.to_json(F.struct(*fields)).alias("doc"))
        made.append(F.when(F.col(ACCEPT_FLAG[family.name]), doc))
    return F.filter(F.array(*made), lambda d: d.isNotNull())


def documents(prepared: DataFrame, families, batch_id, keep=("partition", "offset")) -> DataFrame:
    """One sparse JSON document per stored reading of ``families``.

    A record that two families store gives two documents; all are built in one
    pass over the records.  Always ``tipo`` and ``batch_id``; ``time`` is the raw
    text, now when the key is absent, and left out when it is JSON null.  Other
    fields appear only when they hold a value.  Null struct fields are left out
    by ``to_json``.
    """
    return prepared.where(_any([F.col(ACCEPT_FLAG[family.name]) for family in families])).select(
        *[c for c in keep if c in prepared.columns], F.inline(_documents_of_record(families, batch_id))
    )


def stored_forms(prepared: DataFrame, families, batch_id, keep=("partition", "offset")) -> DataFrame:
    """What each record is stored as, without its decoded levels.

    Per family a struct named like it with the stored columns, null unless the
    family accepts the record; ``documents``, an array of (tipo, doc); and for
    records no family stores, ``reason`` and the text ``value``.  A batch that
    is kept while several outputs are written takes far less room in this form.
    """
    readings = [
        F.when(F.col(ACCEPT_FLAG[f.name]), F.struct(*[e.alias(n) for n, e in family_columns(f).items()])).alias(f.name)
        for f in families
    ]
    return prepared.select(
        *[c for c in keep if c in prepared.columns], *readings,
        _documents_of_record(families, batch_id).alias("documents"), "reason",
        F.when(F.col("reason").isNotNull(), F.col("value").cast("string")).alias("value"),
    )


def family_documents(prepared: DataFrame, family: Family, batch_id, keep=("partition", "offset")) -> DataFrame:
    """The documents of one family."""
    return documents(prepared, (family,), batch_id, keep)


def all_documents(prepared: DataFrame, batch_id, keep=("partition", "offset")) -> DataFrame:
    """The documents of all three families."""
    return documents(prepared, (EM310, EM500, WS302), batch_id, keep)


__all__ = [
    "REASONS", "AIR_TEXT", "acceptance", "prepare_records", "family_columns", "family_readings",
    "rejected_records", "family_documents", "all_documents", "has_key",
]
