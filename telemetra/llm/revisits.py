"""Not-modified revisits in web captures, resolved to the response that they confirm.

A crawler that is told "not modified" stores a revisit record without a body.
An as-of join by canonical URL finds the latest earlier full response; its
validators are checked and the headers that a 304 answer may update are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.session import cut

#: Headers that a "304 Not Modified" answer may carry for the stored response.
UPDATED_BY_304 = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """The form under which captures of one resource meet.

    Scheme, user name, a leading ``www.``, default ports and the fragment go;
    the host is in lower case; query parameters are sorted.
    """
    part = lambda k: F.regexp_extract(F.trim(url), r"^(?i)(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(?::(?:80|443)?(?=[/?#]|$))?(:\d+)?([^?#]*)\??([^#]*)", k)
    query = F.array_join(F.array_sort(F.split(part(4), "&")), "&")
    path = F.when(part(3) == "", "/").otherwise(part(3))
    known = F.concat(F.lower(part(1)), part(2), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(part(1) != "", known).otherwise(F.trim(url))


def _lower_names(headers: Column) -> Column:
    """Headers by lower-case name; the first of equal names counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.coalesce(F.map_from_arrays(names, F.transform(names, lambda n: F.filter(entries, lambda e: e["key"] == n)[0]["value"])), F.create_map().cast("map<string,string>"))


def latest_before(records: DataFrame) -> DataFrame:
    """Add ``found``, the ``response`` of the latest earlier row with the same ``key``.

    ``records`` has ``key``, ``date``, ``record_id`` and ``response`` (null for
    rows that only ask).  Rows are sorted by key and date over all tasks, so
    one key may span many; what a task's first key had before is carried over
    from a table with two rows per partition.
    """
    asks_first = F.col("response").isNotNull()  # a response of the same moment isn't earlier
    ordered = cut(records.withColumn("_full", asks_first).orderBy("key", "date", "_full", "record_id").withColumn("_part", F.spark_partition_id()), "captures")
    edges = ordered.groupBy("_part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    last = (
        ordered.join(F.broadcast(edges.select("_part", F.col("last").alias("key"))), ["_part", "key"])
        .groupBy("_part", "key").agg(F.max_by("response", F.when(F.col("_full"), F.struct("date", "record_id"))).alias("response"))
    )
    ends = last.select("key", "_part", F.lit(1).alias("end"), "response").unionByName(
        edges.select(F.col("first").alias("key"), "_part", F.lit(0).alias("end")), allowMissingColumns=True
    )
    before = Window.partitionBy("key").orderBy("_part", "end").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.last("response", ignorenulls=True).over(before)).where("end = 0").select("_part", "key", "_carried")
    within = Window.partitionBy("_part", "key").orderBy("date", "_full", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ordered.withColumn("found", F.last("response", ignorenulls=True).over(within))
        .join(F.broadcast(carried), ["_part", "key"], "left")
        .withColumn("found", F.coalesce("found", "_carried")).drop("_part", "_full", "_carried")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: what it confirms and the headers that hold from then on.

    ``captures`` has ``record_id``, ``type`` (``response`` or ``revisit``),
    ``url``, ``date``, ``status`` and ``headers``.  Full responses have status
    200.  ``outcome`` is ``resolved``; ``changed`` if the ETags, or without
    them the modification times, differ; ``unchecked`` if there is no pair to
    compare; or ``missing`` without an earlier response or without a URL or
    date.  ``headers`` is null unless resolved.  Bodies aren't moved:
    ``response_id`` names the record that holds it.
    """
    full = (F.col("type") == "response") & (F.col("status") == 200)
    slim = captures.where(full | (F.col("type") == "revisit")).select(
        "record_id", "type", "date", canonical_url(F.col("url")).alias("key"), _lower_names(F.col("headers")).alias("headers")
    )
    response = F.when(F.col("type") == "response", F.struct("record_id", "date", "headers"))
    usable = F.col("key").isNotNull() & F.col("date").isNotNull()
    rows = slim.withColumn("response", response)
    found = latest_before(rows.where(usable)).unionByName(rows.where(~usable), allowMissingColumns=True).where("type = 'revisit'")

    own, old = (lambda name: F.col("headers")[name]), (lambda name: F.col("found.headers")[name])
    tag = lambda value: F.regexp_replace(F.trim(value), "^W/", "")
    same = F.coalesce(tag(own("etag")) == tag(old("etag")), F.trim(own("last-modified")) == F.trim(old("last-modified")))
    outcome = F.when(F.col("found").isNull(), "missing").when(same.isNull(), "unchecked").when(same, "resolved").otherwise("changed")
    update = F.map_filter("headers", lambda k, _: k.isin(*UPDATED_BY_304))
    merged = F.map_concat(F.map_filter("found.headers", lambda k, _: ~F.array_contains(F.map_keys(update), k)), update)
    return found.select(
        "record_id", F.col("key").alias("canonical_url"), "date", outcome.alias("outcome"), F.col("found.record_id").alias("response_id"),
        F.col("found.date").alias("response_date"), F.when(outcome == "resolved", merged).alias("headers"),
    )
