"""Intermediate tables, and jobs called again with the folder of an earlier call."""

from __future__ import annotations

import json

from telemetra.families import EM310
from telemetra.plans import analytics, exports
from telemetra.session import path_exists, read_table, run_dir, temporary_tables


def test_intermediate_tables_are_removed(spark, sf0001):
    out = run_dir(spark, "result")
    with temporary_tables(spark):
        boxes = analytics.box_laeq_by_address(spark, sf0001)
        made = {f.rsplit("/", 2)[0] for f in boxes.inputFiles()}
        boxes.write.parquet(out)
    assert made and not any(path_exists(spark, folder) for folder in made)
    assert spark.read.parquet(out).count() > 0
    assert not analytics.box_laeq_by_address(spark, sf0001).isEmpty()  # outside a block they stay


def test_encoded_rows_hold_the_stored_values(spark, sf0001):
    rows = {r.id: r for r in read_table(spark, sf0001, EM310.table).collect()}
    encoded = exports.encode_envelopes(spark, sf0001).collect()
    assert len(encoded) == len(rows)
    for r in encoded:
        row = rows[r.id]
        some = lambda fields: {k: v for k, v in fields.items() if v not in (None, {})}
        tags = some({"Address": row.Address, "Location": row.Location})
        want = some({"time": row.time and row.time.isoformat(timespec="microseconds"),
                     "deviceInfo": some({"deviceName": row.device_name, "tags": tags}),
                     "object": some({"distance": row.distance, "status": row.status})})
        got = json.loads(r.value)
        if "time" in got:
            got["time"] = got["time"].removesuffix("Z")
        assert got == want
        assert "\\u" not in r.value or "\\u" in json.dumps(want, ensure_ascii=False)
