"""The topic rules against a brute-force Python decoder over every record at sf0.01.

Each record is decoded with ``json`` (a complete object followed by other
text counts as an object), and the routing, classification, acceptance,
rejection reason and stored columns are worked out record by record.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from telemetra.families import FAMILIES
from telemetra.operators import envelope as env
from telemetra.operators import ingest

NOW = dt.datetime(2024, 12, 1)
AIR = ("co2", "temperature", "humidity", "pressure")
SOUND = ("LAeq", "LAI", "LAImax")
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})?$")


def _object(text):
    try:
        value, _ = json.JSONDecoder().raw_decode(text)
    except (json.JSONDecodeError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _level(parent, key):
    if parent is None or key not in parent:
        return None
    return parent[key] if isinstance(parent[key], dict) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _valid(v):
    t = _text(v)
    return t is not None and t != "" and t.lower() != "null"


def _time(v):
    m = ISO.match(v) if isinstance(v, str) else None
    if not m:
        return None
    frac = (m.group(4) or "")[:6].ljust(6, "0")
    zone = m.group(5) or "+00:00"
    zone = "+00:00" if zone == "Z" else zone
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}{zone}")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def judge(text):
    top = _object(text)
    if top is None:
        return {"ok": False, "reason": "malformed", "acc": set()}
    info, obj = _level(top, "deviceInfo"), _level(top, "object")
    tags = _level(info, "tags")
    keys = set(obj or {})
    name = (info or {}).get("deviceName")
    air_name = isinstance(name, str) and name.upper().startswith("EMS-")
    routes = {"EM310": "distance" in keys, "EM500": bool(keys & set(AIR)) or air_name,
              "WS302": bool(keys & set(SOUND))}
    target = ("em310_soterrados" if routes["EM310"] else "em500_co2" if routes["EM500"]
              else "ws302_sonido" if routes["WS302"] else "otros")
    broken = (("object" in top and top["object"] is None) or ("deviceInfo" in top and top["deviceInfo"] is None)
              or (info is not None and "tags" in info and info["tags"] is None))
    null_name = info is not None and "deviceName" in info and info["deviceName"] is None
    time_bad = "time" in top and top["time"] is not None and _time(_text(top["time"])) is None
    base = not broken and not time_bad
    o = obj or {}
    acc = set()
    if base and routes["EM310"] and _valid(o.get("distance")) and _valid(o.get("status")):
        acc.add("EM310")
    if base and routes["EM500"] and not null_name and any(_valid(o.get(m)) for m in AIR):
        acc.add("EM500")
    if base and routes["WS302"] and any(_valid(o.get(m)) for m in SOUND):
        acc.add("WS302")
    if acc:
        reason = None
    elif broken or (routes["EM500"] and null_name):
        reason = "null_field"
    elif not any(routes.values()):
        reason = "unrouted"
    else:
        reason = "invalid"

    def absent_empty(level, key):
        return "" if level is None or key not in level else _text(level[key])

    time = NOW if "time" not in top else _time(_text(top["time"]))
    stored = {
        "EM310": (time, absent_empty(info, "deviceName"), absent_empty(tags, "Address"),
                  absent_empty(tags, "Location"), _text(o.get("distance")), _text(o.get("status"))),
        "EM500": (time, (absent_empty(info, "deviceName") or "").upper() if absent_empty(info, "deviceName") is not None
                  else None, absent_empty(tags, "Address"), absent_empty(tags, "Location"))
        + tuple(x for m in AIR for x in (_text(o.get(m)), absent_empty(obj, f"{m}_status"),
                                         absent_empty(obj, f"{m}_message"))),
        "WS302": (time, absent_empty(info, "tenantName"), absent_empty(tags, "Address"),
                  absent_empty(tags, "Location"), *[_text(o.get(m)) for m in SOUND], absent_empty(obj, "status")),
    }
    return {"ok": True, "routes": routes, "target": target, "reason": reason, "acc": acc, "stored": stored}


@pytest.fixture(scope="module")
def records(spark, sf001):
    return spark.read.parquet(f"{sf001}/envelopes.parquet")


@pytest.fixture(scope="module")
def expected(records):
    rows = records.select("partition", "offset", "value").collect()
    return [((r["partition"], r["offset"]), judge(bytes(r["value"]).decode("utf-8"))) for r in rows]


def _bag(items):
    return sorted(items, key=repr)


def test_routes_and_first_match(records, expected):
    decoded = env.classify_first_match(env.route_flags(env.decode_envelopes(records)).where("ok"))
    got = _bag(((r["partition"], r["offset"]), (r["is_em310"], r["is_em500"], r["is_ws302"]), r["target"])
               for r in decoded.collect())
    want = _bag((k, (e["routes"]["EM310"], e["routes"]["EM500"], e["routes"]["WS302"]), e["target"])
                for k, e in expected if e["ok"])
    assert got == want


def test_reasons(records, expected):
    prepared = ingest.prepare_records(records, NOW)
    got = _bag(((r["partition"], r["offset"]), r["reason"]) for r in prepared.select("partition", "offset", "reason").collect())
    assert got == _bag((k, e["reason"]) for k, e in expected)


@pytest.mark.parametrize("family", FAMILIES, ids=[f.name for f in FAMILIES])
def test_stored_rows(records, expected, family):
    prepared = ingest.prepare_records(records, NOW)
    rows = ingest.family_readings(prepared, family).collect()
    got = _bag(((r["partition"], r["offset"]), tuple(r)[2:]) for r in rows)
    want = _bag((k, e["stored"][family.name]) for k, e in expected if family.name in e["acc"])
    assert got == want
