"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.session import cut


def _moved(rows: DataFrame, column: str, up: DataFrame) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by where ``up`` sends them."""
    to = up.select(F.col("node").alias("_from"), F.col("root").alias("_to"))
    joined = rows.join(to, rows[column] == to["_from"], "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``) that isn't the smallest of its component.

    ``root`` is the smallest node reachable.  In each round every node hooks to
    its smallest neighbour if that is smaller, chains of hooks are shortened by
    halving, and links between the roots remain.  Minima are combined before a
    shuffle and each table is written between the joins, so a node with any
    number of links is split over tasks.
    """
    links = cut(links.where("a <> b").select("a", "b").distinct(), "links")
    found = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = cut(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).where("root < node"), "hooks")
        while not up.join(up.select(F.col("node").alias("root")), "root", "left_semi").isEmpty():
            up = cut(_moved(up, "root", up), "hooks")
        found = up if found is None else _moved(found, "root", up).unionByName(up)
        links = cut(_moved(_moved(links, "a", up), "b", up).where("a <> b").distinct(), "links")
    return links.selectExpr("a AS node", "b AS root") if found is None else cut(found, "roots")
