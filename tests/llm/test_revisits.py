"""Resolution against a plain search through all earlier records."""

import datetime as dt
import random

from pyspark.sql import functions as F

from telemetra.llm import revisits


def test_canonical_url(spark):
    urls = {
        "HTTP://www.Example.com:80/A?b=2&a=1#top": "example.com/A?a=1&b=2", "https://user@example.com": "example.com/", "https://example.com:443/": "example.com/",
        "http://example.com:8080/x": "example.com:8080/x", "http://example.com?q": "example.com/?q", "odd text": "odd text", "": "", None: None,
    }
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", revisits.canonical_url(F.col("url")))
    assert {r[0]: r[1] for r in rows.collect()} == urls


def test_against_plain_search(spark):
    # Invented captures; one address has a third of them.
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(900):
        kind = rng.choice(["response", "revisit", "revisit"])
        url = "http://hot.example/" if i % 3 == 0 else f"http://{rng.choice('ab')}.example/{rng.randrange(40)}"
        headers = {k: v for k, v in (("ETag", rng.choice(["x", 'W/x', "y"])), ("last-modified", rng.choice("pq")), ("Server", str(i)), ("Date", str(i))) if rng.random() < 0.7}
        rows.append((i, kind, rng.choice([url, url.upper().replace("HTTP", "https")]) if i % 50 else None, start + dt.timedelta(minutes=rng.randrange(400)), rng.choice([200, 200, 404]) if kind == "response" else 304, headers if i % 41 else None, 0))
    table = spark.createDataFrame(rows, "record_id long, type string, url string, date timestamp, status int, headers map<string,string>, key int")
    found = {r.record_id: r for r in revisits.resolve_revisits(table.repartition(7)).collect()}
    assert set(found) == {r[0] for r in rows if r[1] == "revisit"}
    low = lambda h: {k.lower(): v for k, v in (h or {}).items()}
    for i, kind, url, date, _, headers, _ in rows:
        if kind != "revisit":
            continue
        same = [r for r in rows if url and r[2] and r[1] == "response" and r[4] == 200 and r[3] < date and r[2].lower().split("//")[1] == url.lower().split("//")[1]]
        if not same:
            assert (found[i].outcome, found[i].response_id) == ("missing", None)
            continue
        last = max(same, key=lambda r: (r[3], r[0]))
        own, old = low(headers), low(last[5])
        pairs = [(own[k].removeprefix("W/"), old[k].removeprefix("W/")) for k in ("etag", "last-modified") if k in own and k in old]
        outcome = "unchecked" if not pairs else "resolved" if pairs[0][0] == pairs[0][1] else "changed"
        assert (found[i].outcome, found[i].response_id) == (outcome, last[0])
        merged = old | {k: v for k, v in own.items() if k in revisits.UPDATED_BY_304}
        assert found[i].headers == (merged if outcome == "resolved" else None)
    assert revisits.resolve_revisits(table.limit(0)).count() == 0
