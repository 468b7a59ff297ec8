"""Export rows to JSON envelopes, ready for the topic.

Each kept cell is nested by its source header path (``deviceInfo.tags.Address``
becomes ``{"deviceInfo": {"tags": {"Address": ...}}}``).  Missing cells are
left out and so is a parent whose children are all missing, except that
``object`` cells may be written as explicit JSON nulls, depending on the
family's policy.  ``object`` is built as a map because ``to_json`` keeps null
map values but drops null struct fields.  Text is written unescaped UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.families import NA_TOKENS, Family, header_path
from telemetra.functions.timeparse import iso_text, moment
from telemetra.sources.exports import drop_blank_rows, select_family_columns


def _tree(columns: dict[str, Column]) -> dict:
    root: dict = {}
    for path, col in columns.items():
        node = root
        parts = path.split(".")
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = col
    return root


def _has_any(node) -> Column:
    if isinstance(node, dict):
        flags = [_has_any(v) for v in node.values()]
        out = flags[0]
        for f in flags[1:]:
            out = out | f
        return out
    return node.isNotNull()


def _build(node: dict, path: str, object_nulls: str) -> Column:
    if path == "object" and object_nulls in ("null", "forced"):
        pairs = []
        for k, v in node.items():
            pairs += [F.lit(k), v]
        as_map = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
        if object_nulls == "forced" or not pairs:
            return as_map
        return F.when(_has_any(node), as_map)
    fields = []
    for k, v in node.items():
        child = _build(v, f"{path}.{k}" if path else k, object_nulls) if isinstance(v, dict) else v
        fields.append(child.alias(k))
    return F.when(_has_any(node), F.struct(*fields))


def nest_json(columns: dict[str, Column], object_nulls: str = "omit") -> Column:
    """JSON text of the envelope holding ``columns`` (header path -> text column).

    ``object_nulls``: ``omit`` leaves missing object cells out, ``null`` writes
    them as JSON null when object has any cell, ``forced`` always writes
    object with its nulls.
    """
    tree = _tree(columns)
    if object_nulls == "forced":
        tree.setdefault("object", {})
    fields = []
    for k, v in tree.items():
        fields.append((_build(v, k, object_nulls) if isinstance(v, dict) else v).alias(k))
    return F.to_json(F.struct(*fields))


def _now_text(now) -> Column:
    now_col = F.current_timestamp() if now is None else moment(now)
    return iso_text(now_col)


def envelopes_from_export(df: DataFrame, family: Family, now=None, object_nulls: str | None = None) -> DataFrame:
    """One envelope per kept export row: drop blank rows, keep the whitelist, nest.

    ``df`` holds the export's text columns; cells equal to a missing-value
    token count as missing (as do nulls).  A missing time becomes ``now``
    (ISO-8601 UTC; the current time when not given).  Returns a single
    ``value`` column.
    """
    kept = select_family_columns(drop_blank_rows(df), family)
    cols: dict[str, Column] = {}
    for c in kept.columns:
        cell = F.col(f"`{c}`")
        cols[header_path(c)] = F.when(~cell.isin(*NA_TOKENS), cell)
    cols["time"] = F.coalesce(cols["time"], _now_text(now)) if "time" in cols else _now_text(now)
    policy = object_nulls or family.object_nulls
    return kept.select(nest_json(cols, policy).alias("value"))


def encode_rows(df: DataFrame, paths: dict[str, str], time_col: str = "time") -> DataFrame:
    """Serialise stored rows back to envelopes (id kept).

    ``paths`` maps stored column to header path; the time is written as
    ISO-8601 UTC text.  Null fields and empty parents are omitted.
    """
    cols = {"time": iso_text(F.col(time_col))}
    for c, p in paths.items():
        cols[p] = F.col(c)
    return df.select("id", nest_json(cols, "omit").alias("value"))
