"""Moving averages over all readings in a global order, without a one-task window.

An unpartitioned window would pull every row into one task.  Instead:

1. sort globally (range partitioning spreads even one hot day over many
   tasks) and give each row its global position from per-partition counts --
   a table with one row per partition, broadcast because its size is bounded
   by the partition count;
2. cut positions into fixed blocks and copy the last ``n - 1`` rows of each
   block into the next one;
3. run the ``n``-row window per block, then drop the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.session import cut

BLOCK_ROWS = 1 << 20
_INDEX_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_positions(df: DataFrame, order: list) -> DataFrame:
    """Add ``pos`` (1-based) in the total order given by ``order`` (must be unique)."""
    # Sorted once and written: the counts and the rows both read the same
    # numbered table, so the sort never runs twice.
    ordered = cut(df.orderBy(*order).withColumns({
        "_pid": F.spark_partition_id(),
        "_idx": F.monotonically_increasing_id().bitwiseAND(F.lit(_INDEX_BITS)),
    }), "positions")
    per_part = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    # One row per partition: a bounded, small table.
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn("pos", F.col("_off") + F.col("_idx") + 1)
        .drop("_pid", "_idx", "_off")
    )


def moving_mean(df: DataFrame, value: str, order: list, n: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``moving_avg``: mean of the row's value and the ``n - 1`` rows before it
    in ``order``; null until ``n`` rows are available."""
    if block_rows < n:
        raise ValueError("block_rows must be at least n")
    pos = global_positions(df, order)
    block = F.floor((F.col("pos") - 1) / block_rows)
    in_tail = ((F.col("pos") - 1) % block_rows) >= block_rows - (n - 1)
    copies = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = pos.withColumn("_shift", F.explode(copies)).withColumn("_block", block + F.col("_shift"))
    w = Window.partitionBy("_block").orderBy("pos").rowsBetween(-(n - 1), 0)
    avg = F.when(F.count(value).over(w) == n, F.avg(value).over(w))
    return (
        spread.withColumn("moving_avg", avg)
        .where(F.col("_shift") == 0)
        .drop("_shift", "_block", "pos")
    )
