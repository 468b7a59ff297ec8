"""Hand-traced envelopes through decoding, routing, acceptance, documents and classification.

The messages are made up for these tests; each pins one decision about
key presence, validity, null levels or malformed input.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from telemetra.families import EM310, EM500, WS302
from telemetra.operators import envelope as env
from telemetra.operators import ingest

NOW = dt.datetime(2024, 11, 30, 12, 0, 0)

# (message, families that store it, rejection reason, first-match table)
CASES = {
    1: ('{"object":{"distance":42.5,"status":"ok"}}', {"EM310"}, None, "em310_soterrados"),
    2: ('{"object":{"distance":42.5}}', set(), "invalid", "em310_soterrados"),
    3: ('{"object":{"distance":"NuLl","status":"ok"}}', set(), "invalid", "em310_soterrados"),
    4: ('{"object":{"distance":0,"status":"ok"}}', {"EM310"}, None, "em310_soterrados"),
    5: ('{"deviceInfo":{"deviceName":"ems-7"},"object":{"co2":null,"humidity":40}}', {"EM500"}, None, "em500_co2"),
    6: ('{"deviceInfo":{"deviceName":"ems-7"},"object":{}}', set(), "invalid", "em500_co2"),
    7: ('{"object":{"co2":null}}', set(), "invalid", "em500_co2"),
    8: ('{"deviceInfo":{"deviceName":null},"object":{"co2":410}}', set(), "null_field", "em500_co2"),
    9: ('{"deviceInfo":{"deviceName":null},"object":{"distance":5,"status":"ok"}}', {"EM310"}, None, "em310_soterrados"),
    10: ('{"object":{"LAeq":"","LAI":61.2}}', {"WS302"}, None, "ws302_sonido"),
    11: ('{"object":{"LAeq":"err"}}', {"WS302"}, None, "ws302_sonido"),
    12: ('{"object":{"distance":5,"status":"ok","co2":410,"LAeq":60}}', {"EM310", "EM500", "WS302"}, None,
         "em310_soterrados"),
    13: ('{"object":{"battery":97}}', set(), "unrouted", "otros"),
    14: ('{"object.co2":410}', set(), "unrouted", "otros"),
    15: ('{"object":null}', set(), "null_field", "otros"),
    16: ('{"deviceInfo":{"tags":null},"object":{"LAeq":60}}', set(), "null_field", "ws302_sonido"),
    17: ('{"time":null,"object":{"LAeq":60}}', {"WS302"}, None, "ws302_sonido"),
    18: ('{broken', set(), "malformed", None),
}


@pytest.fixture(scope="module")
def records(spark):
    rows = [(0, k, bytearray(v[0].encode())) for k, v in CASES.items()]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary")


@pytest.fixture(scope="module")
def prepared(records):
    return ingest.prepare_records(records, NOW).cache()


def test_acceptance_and_reasons(prepared):
    got = {r["offset"]: r for r in prepared.collect()}
    for k, (_, stored, reason, _) in CASES.items():
        row = got[k]
        accepted = {name for name, flag in ingest.ACCEPT_FLAG.items() if row[flag]}
        assert accepted == stored, k
        assert row["reason"] == reason, k


def test_first_match_classification(records):
    decoded = env.route_flags(env.decode_envelopes(records)).where(F.col("ok"))
    got = {r["offset"]: r["target"] for r in env.classify_first_match(decoded).collect()}
    expected = {k: v[3] for k, v in CASES.items() if v[3] is not None}
    assert got == expected


def test_stored_columns_keep_absent_and_null_apart(prepared):
    distance = {r["offset"]: r for r in ingest.family_readings(prepared, EM310).collect()}
    assert distance[1]["device_name"] == "" and distance[1]["Address"] == ""
    assert distance[9]["device_name"] is None
    air = {r["offset"]: r for r in ingest.family_readings(prepared, EM500).collect()}
    assert air[5]["device_name"] == "EMS-7" and air[5]["co2"] is None and air[5]["humidity"] == "40"
    sound = {r["offset"]: r for r in ingest.family_readings(prepared, WS302).collect()}
    assert sound[17]["time"] is None
    assert sound[10]["LAeq"] == "" and sound[10]["LAI"] == "61.2"
    assert set(sound) == {10, 11, 12, 17}


def test_missing_time_takes_now(prepared):
    row = ingest.family_readings(prepared, EM310).where(F.col("offset") == 1).first()
    assert row["time"] == NOW


def test_documents_are_sparse_and_keep_zero(prepared):
    docs = {(r["tipo"], r["offset"]): json.loads(r["doc"]) for r in ingest.all_documents(prepared, 7).collect()}
    zero = docs[("EM310", 4)]
    assert zero["distance"] == "0" and zero["status"] == "ok" and zero["batch_id"] == 7
    assert "device_name" not in zero and "Address" not in zero
    air = docs[("EM500", 5)]
    assert air["device_name"] == "EMS-7" and air["humidity"] == "40" and "co2" not in air
    assert not any(k.endswith("_status") or k.endswith("_message") for k in air)
    sound = docs[("WS302", 10)]
    assert "LAeq" not in sound and sound["LAI"] == "61.2"
    assert {k[0] for k in docs if k[1] == 12} == {"EM310", "EM500", "WS302"}


def test_rejected_records_carry_value_and_reason(prepared):
    rejected = {r["offset"]: r for r in ingest.rejected_records(prepared).collect()}
    assert rejected[18]["value"] == "{broken" and rejected[18]["reason"] == "malformed"
    assert set(rejected) == {k for k, v in CASES.items() if not v[1]}


def test_single_family_quarantine_uses_its_own_rules(records):
    only_sound = ingest.prepare_records(records, NOW, families=(WS302,))
    reasons = {r["offset"]: r["reason"] for r in only_sound.collect()}
    assert reasons[1] == "unrouted"  # a distance reading is not routed to the sound family
    assert reasons[8] == "unrouted"  # the null-name rule belongs to the air family
    assert reasons[12] is None


def test_decode_keeps_key_presence(records):
    row = env.decode_envelopes(records).where(F.col("offset") == 7).first()
    assert row["ok"] and "co2" in row["obj"] and row["obj"]["co2"] is None
    broken = env.decode_envelopes(records).where(F.col("offset") == 18).first()
    assert not broken["ok"] and broken["obj"] is None


def test_text_may_hold_the_number_mark(spark):
    """The private-use character that marks numbers is ordinary text to a sensor; these texts are made up."""
    mark = env.MARK
    texts = [f"A{mark}5", mark, f"{mark}-1", f'"{mark}{mark}7"', f"\\{mark}2", "\\ue0003", f"{mark}\\"]
    made = []
    for text in texts:
        body = {"time": text, "n": 1.10, mark: 2, "deviceInfo": {"deviceName": text, "tags": {"Address": text}},
                "object": {"distance": text, "status": -7, "inner": {"k": text, "m": 3}}}
        made += [json.dumps(body), json.dumps(body, ensure_ascii=False)]
    df = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate(made)], "offset int, value binary")
    for r in env.decode_envelopes(df).collect():
        text = texts[r["offset"] // 2]
        assert (r["top"]["time"], r["top"]["n"], r["top"][mark]) == (text, "1.1", "2")
        assert (r["info"]["deviceName"], r["tags"]["Address"], r["obj"]["distance"]) == (text, text, text)
        assert r["obj"]["status"] == "-7" and json.loads(r["obj"]["inner"]) == {"k": text, "m": 3}
    for r in env.decode_typed(df).collect():
        text = texts[r["offset"] // 2]
        assert (r["time"], r["device_name"], r["distance"], r["status"]) == (text, text, text, "-7")
