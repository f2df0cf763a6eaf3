"""Order-dependent operators that stay distributed.

Spark has no file order, and a window with an ``orderBy`` but no partition key runs in a single
task. These recipes avoid that:

* :func:`with_position` numbers rows 1..N in a global order. The rows are range-partitioned on
  the order key (balanced by sampling, and equal keys split only when they are exact copies),
  each partition counts its rows, a prefix sum over those few counts gives every partition its
  starting number, and rows add their index within the sorted partition.
* :func:`with_id_position` does the same for an integer order key without sampling: fixed blocks
  of key values, counted and offset by a prefix sum, then numbered inside each block.
* :func:`with_lookback` evaluates a window that looks back at most ``k`` rows. Rows are cut into
  blocks of the order key; each block also receives the last ``k`` rows that precede it (taken
  from the small table of block tails), the window runs per block, and the copied rows are
  dropped again. The result equals the same window over the whole order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import cut_lineage


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols], F.lit(True))


def with_position(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` over the whole frame.

    The range-sorted rows are checkpointed once to the shared checkpoint folder: the partition
    counts and the rows must come from the very same partitioning, and a second range exchange
    could sample different bounds. The checkpoint also cuts the lineage, so a lost executor does
    not redo the sort.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    # One row per range partition: the broadcast side is bounded by ``n``.
    out = tagged.join(F.broadcast(starts), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return out.withColumn(name, (F.col("_start") + local + 1).cast("bigint")).drop("_mid", "_pid", "_start")


def with_id_position(df: DataFrame, order: str, name: str = "position", block_size: int = 1 << 20) -> DataFrame:
    """Add ``name`` = 1, 2, ... in the order of the integer column ``order``, without sampling.

    Rows are cut into blocks of ``block_size`` consecutive key values; a block holds at most that
    many distinct keys, so no block can grow with a hot key beyond its copies. Each block counts
    its rows, a prefix sum over the small per-block table gives every block its first number, and
    ``row_number`` inside the block adds the rest. Every step is a deterministic hash exchange, so
    a recomputed task gives the same numbers and nothing has to be materialised first.
    """
    blk = F.floor(F.col(order) / F.lit(block_size))
    base = df.withColumn("_blk", blk)
    counts = base.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_blk",
        F.coalesce(F.sum("_n").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"),
    )
    inside = Window.partitionBy("_blk").orderBy(order)
    numbered = base.join(starts, "_blk").withColumn(name, (F.col("_start") + F.row_number().over(inside)).cast("bigint"))
    return numbered.drop("_blk", "_start")


def with_lookback(
    df: DataFrame,
    order: list[str],
    block: Column,
    k: int,
    columns: dict[str, Column],
    partition: list[str] | None = None,
) -> DataFrame:
    """Add window ``columns`` whose frames reach at most ``k`` rows back along ``order``.

    ``columns`` are built against the window ``Window.partitionBy(*partition, "_blk")
    .orderBy(*order)``; pass them through :func:`lookback_window`. ``block`` must be monotone in
    ``order`` within a partition (for example ``floor(id / size)`` or the hour of a timestamp).
    """
    part = list(partition or [])
    base = df.withColumn("_blk", block).withColumn("_carry", F.lit(False))
    # Last k rows of each block; the tails table holds at most k rows per non-empty block.
    desc = Window.partitionBy(*part, "_blk").orderBy(*[F.col(c).desc() for c in order])
    tails = base.withColumn("_r", F.row_number().over(desc)).where(F.col("_r") <= k).drop("_r")
    # g: 1-based position of each tail row among all tail rows of its partition.
    tails = tails.withColumn("_g", F.row_number().over(Window.partitionBy(*part).orderBy("_blk", *order)))
    # c: number of tail rows in the blocks before each block.
    blocks = tails.groupBy(*part, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    blocks = blocks.select(
        *part,
        F.col("_blk").alias("_to"),
        F.coalesce(
            F.sum("_cnt").over(
                Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_c"),
    )
    # A block needs the tail rows with g in (c - k, c]: each tail row feeds the blocks with c = g + j.
    fed = tails.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    cond = _null_safe_on(fed, blocks, part) & (blocks["_c"] == fed["_g"] + fed["_j"])
    carried = (
        fed.join(blocks, cond)
        .select(*[fed[c] for c in df.columns], blocks["_to"].alias("_blk"), F.lit(True).alias("_carry"))
    )
    both = base.unionByName(carried)
    return both.withColumns(columns).where(~F.col("_carry")).drop("_blk", "_carry")


def lookback_window(order: list[str], partition: list[str] | None = None) -> Window:
    """The window specification that :func:`with_lookback` columns must use."""
    return Window.partitionBy(*(partition or []), "_blk").orderBy(*order)


def id_block(order_col: str, size: int) -> Column:
    """Blocks of ``size`` consecutive values of an integer order key."""
    return F.floor(F.col(order_col) / F.lit(size))
