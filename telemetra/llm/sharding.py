"""Balanced label propagation: linked documents in the same shard, shards of even size.

Documents that share a link value (here: the same text) are neighbours.  In each
round, joins count every document's neighbours by shard and documents move to
the shard where most of them are, as far as its quota allows.  Documents
without neighbours can be anywhere without cutting a link; they fill the shards
up in the end.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.rolling import global_positions
from telemetra.session import cut, read_table

SHARDS = 8
MOST_ROUNDS = 8

#: Neighbours move in this many waves, so that a quota splits one of them at most.
WAVES = 256


def _spread(value: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(value, F.lit("spread")), F.lit(parts)).cast("int")


def quotas(wishes: dict[tuple[int, int], int], sizes: list[int], capacity: list[int]) -> list[int]:
    """How many documents may enter each shard, given how many wish to go from one to another.

    Starts with all of them and takes back what a shard can't hold after others
    have left it, until that changes nothing more.
    """
    shards = range(len(sizes))
    share = [1.0] * len(sizes)
    wanted = [sum(wishes.get((a, b), 0) for a in shards) for b in shards]
    for _ in range(50):
        leaving = [sum(wishes.get((a, b), 0) * share[b] for b in shards) for a in shards]
        share = [min(share[b], max(0.0, capacity[b] - sizes[b] + leaving[b]) / wanted[b]) if wanted[b] else 0.0 for b in shards]
    return [int(share[b] * wanted[b]) for b in shards]


def propagate(links: DataFrame, capacity: list[int], rounds: int = MOST_ROUNDS) -> DataFrame:
    """(``node``, ``lead``, ``shard``) for every node of ``links`` (``node``, ``link``).

    Neighbours are counted per link value and shard, so a value shared by a
    third of all nodes costs a few rows, and no pairs are formed.  ``lead``, the
    smallest link of a node, keeps neighbours next to each other in any order.
    Quotas hold approximately; ``assign`` makes the sizes exact.
    """
    shards = len(capacity)
    labels = cut(links.groupBy("node").agg(F.min("link").alias("lead")).withColumn("shard", _spread(F.col("node"), shards)), "labels")
    sizes = [0] * shards
    for shard, n in labels.groupBy("shard").count().collect():
        sizes[shard] = n
    closed: list[int] = []  # shards that couldn't take all who wished to enter
    for _ in range(rounds):
        placed = links.join(labels.select("node", "shard"), "node")
        counts = placed.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
        # Equal counts are told apart in the same way by all neighbours, so that they meet where there is room.
        tie = F.when(F.col("shard").isin(closed), 0.0).otherwise((F.pmod(F.xxhash64("link", "shard"), F.lit(1000)) + 1) / 2000)
        votes = cut(counts.groupBy("link").agg(F.collect_list(F.struct("shard", (F.col("n") + tie).alias("n"))).alias("votes")), "votes")
        scores = (
            links.join(votes, "link").select("node", F.explode("votes").alias("v"))
            .groupBy("node", F.col("v.shard").alias("to")).agg(F.sum("v.n").alias("n"))
        )
        best = scores.join(labels, "node").where((F.col("to") == F.col("shard")) | ~F.col("to").isin(closed))
        wish = cut(
            best.groupBy("node", "lead", "shard").agg(F.max_by("to", F.struct("n", "to")).alias("to"))
            .withColumn("wave", _spread(F.col("lead"), WAVES)),
            "wishes",
        )
        waves: dict[int, dict[int, int]] = defaultdict(dict)
        wishes: dict[tuple[int, int], int] = defaultdict(int)
        for a, b, wave, n in wish.where("to <> shard").groupBy("shard", "to", "wave").count().collect():  # at most shards² * WAVES rows
            waves[b][wave] = waves[b].get(wave, 0) + n
            wishes[a, b] += n
        if not wishes:
            break
        allowed = quotas(wishes, sizes, capacity)
        closed += [b for b in waves if allowed[b] < sum(waves[b].values()) and b not in closed]
        goes = F.lit(False)
        for b, by_wave in waves.items():
            left = allowed[b]
            for wave in sorted(by_wave):
                if by_wave[wave] > left:
                    part = F.pmod(F.xxhash64("node", F.lit(b)), F.lit(1 << 30)) < int(left / by_wave[wave] * (1 << 30))
                    goes = goes | ((F.col("to") == b) & ((F.col("wave") < wave) | ((F.col("wave") == wave) & part)))
                    break
                left -= by_wave[wave]
            else:
                goes = goes | (F.col("to") == b)
        labels = cut(wish.select("node", "lead", F.when(goes, F.col("to")).otherwise(F.col("shard")).alias("shard")), "labels")
        sizes = [0] * shards
        for shard, n in labels.groupBy("shard").count().collect():
            sizes[shard] = n
    return labels


def _lookup(values: list[int], at: Column) -> Column:
    return F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), at + 1)


def assign(nodes: DataFrame, labels: DataFrame, n_nodes: int, shards: int = SHARDS) -> DataFrame:
    """``nodes`` with ``shard`` and ``slot``, shard sizes at most one apart.

    All nodes are put in one order by a distributed sort: shard by shard, then
    those without neighbours.  A shard keeps its first nodes up to its size;
    the others, in that order, fill the room that is left.  ``slot`` counts from
    0 in each shard.
    """
    target = [n_nodes // shards + (b < n_nodes % shards) for b in range(shards)]
    sizes = [0] * shards
    for shard, n in labels.groupBy("shard").count().collect():
        sizes[shard] = n
    starts = [sum(sizes[:b]) for b in range(shards + 1)]
    kept = [min(s, t) for s, t in zip(sizes, target)]
    over = [sum(sizes[:b]) - sum(kept[:b]) for b in range(shards + 1)]
    room = [sum(target[:b]) - sum(kept[:b]) for b in range(shards + 1)]

    joined = nodes.join(labels, "node", "left").withColumn("shard", F.coalesce("shard", F.lit(shards)))
    placed = global_positions(joined, ["shard", "lead", "node"])
    rank = F.col("pos") - 1 - _lookup(starts, F.col("shard"))
    stays = rank < _lookup([*kept, 0], F.col("shard"))
    turn = _lookup(over, F.col("shard")) + rank - _lookup([*kept, 0], F.col("shard"))  # among those that fill up
    filled = sum(((turn >= room[b]).cast("int") for b in range(1, shards)), F.lit(0))
    return (
        placed.withColumns({"_old": F.col("shard"), "_stays": stays, "_rank": rank, "_turn": turn, "_filled": filled})
        .withColumn("shard", F.when(F.col("_stays"), F.col("_old")).otherwise(F.col("_filled")).cast("int"))
        .withColumn("slot", F.when(F.col("_stays"), F.col("_rank")).otherwise(F.col("_turn") - _lookup(room, F.col("_filled")) + _lookup(kept, F.col("_filled"))))
        .drop("_old", "_stays", "_rank", "_turn", "_filled", "pos", "lead")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row of ``docs`` with its shard and slot; equal texts are neighbours.

    ``size`` is the text's UTF-8 bytes plus 1.  Null texts count as empty.  A
    group of copies larger than a shard fills whole shards.  Rows are told
    apart by their place, so repeated or null ids don't matter.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    nodes = cut(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.md5(text.cast("binary"))).alias("link"), F.monotonically_increasing_id().alias("node"),
        ),
        "nodes",
    )
    shared = cut(nodes.groupBy("link").count().where("count > 1").select("link"), "shared")
    links = cut(nodes.select("node", "link").join(shared, "link", "left_semi"), "links")
    n = nodes.count()
    capacity = [n // shards + (b < n % shards) for b in range(shards)]
    return assign(nodes.drop("link"), propagate(links, capacity), n, shards)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards whose counts are at most one apart."""
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
