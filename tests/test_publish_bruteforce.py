"""Publishing every export row at sf0.01 against a brute-force Python envelope builder."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from telemetra.families import FAMILIES, NA_TOKENS, header_path
from telemetra.operators.publish import envelopes_from_export
from telemetra.plans.exports import ALL_EXPORTS_NULLS, ingest_audit

NOW = dt.datetime(2024, 12, 1, 8, 30)
NOW_TEXT = "2024-12-01T08:30:00.000000Z"


def _missing(v):
    return v is None or v in NA_TOKENS


def envelope(row: dict, family, policy: str):
    """The envelope of one export row, or None when every cell is missing."""
    if all(_missing(v) for v in row.values()):
        return None
    whitelist = set(family.export_whitelist)
    tree: dict = {}
    for col, value in row.items():
        path = header_path(col)
        if path not in whitelist:
            continue
        parts = path.split(".")
        if _missing(value):
            if parts[0] == "object" and policy in ("null", "forced"):
                tree.setdefault("object", {})[parts[1]] = None
            continue
        node = tree
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = value
    obj = tree.get("object")
    if policy == "null" and obj is not None and all(v is None for v in obj.values()):
        del tree["object"]
    if policy == "forced":
        tree.setdefault("object", {})
    if "time" not in tree:
        tree["time"] = NOW_TEXT
    return tree


def _canon(value):
    return json.dumps(value, sort_keys=True, ensure_ascii=False)


@pytest.mark.parametrize("family", FAMILIES, ids=[f.name for f in FAMILIES])
def test_publish_matches_brute_force(spark, sf001, family):
    export = spark.read.parquet(f"{sf001}/{family.export}.parquet")
    for policy in {family.object_nulls, ALL_EXPORTS_NULLS[family.name]}:
        got = sorted(_canon(json.loads(r["value"])) for r in envelopes_from_export(export, family, NOW, policy).collect())
        want = sorted(_canon(e) for e in (envelope(r.asDict(), family, policy) for r in export.collect()) if e is not None)
        assert got == want, (family.name, policy)


def test_audit_counts_match_brute_force(spark, sf001):
    audit = {r["file"]: r for r in ingest_audit(spark, sf001).collect()}
    total_read = total_kept = 0
    for family in FAMILIES:
        rows = spark.read.parquet(f"{sf001}/{family.export}.parquet").collect()
        kept = sum(1 for r in rows if not all(_missing(v) for v in r))
        assert (audit[family.export]["rows_read"], audit[family.export]["rows_kept"]) == (len(rows), kept)
        assert audit[family.export]["rows_sent"] == kept and audit[family.export]["missing_columns"] == []
        total_read += len(rows)
        total_kept += kept
    assert (audit["ALL"]["rows_read"], audit["ALL"]["rows_kept"], audit["ALL"]["family"]) == (total_read, total_kept, None)
