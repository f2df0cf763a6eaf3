"""Per-region window reports that scale past one task per region.

With only a handful of regions, ``Window.partitionBy("region")`` would give a handful of busy
tasks however large the table. Each report below therefore cuts the work by a second key:

* running total: exact sums per region and block of time, a prefix sum over that small table, and a
  window inside each block;
* moving average: the look-back recipe of :mod:`meterlake.operators.ordering` with the same blocks;
* rank: counts per distinct (region, value) first, then prefix counts over integer value buckets,
  so equal values collapse before any window runs;
* top peaks: ``rank() <= k`` is planned as ``WindowGroupLimit``, which keeps only the top rows of
  each region in every partition before the shuffle.

Blocks of time end where they hold enough rows, so a dense hour spreads over as many tasks as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numeric import exact, nan_to_null
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.ordering import lookback_window, with_lookback
from meterlake.session import cut_lineage

#: Rows that one task's part of a key's time order holds, about.
BLOCK_ROWS = 200_000
#: Parts that the null values of one key are dealt to when ranks are joined.
NULL_PARTS = 64


def time_blocks(df: DataFrame, key: str, ts: str, x: Column, rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with ``_block``, consecutive minutes of one key that together hold about ``rows`` rows, and the exact sum
    ``_before`` and number ``_before_n`` of the values ``x`` in the key's earlier blocks."""
    minute = F.floor(F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts)))
    minutes = df.groupBy(F.col(key).alias("_key"), minute.alias("_minute")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(x).alias("_sum"), F.count(x).alias("_n"))
    earlier = Window.partitionBy("_key").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("_block", F.floor(F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) / rows))
    # What the rows before a block add up to is what stands before its first minute.
    minutes = minutes.withColumns({"_before": F.sum("_sum").over(earlier), "_before_n": F.sum("_n").over(earlier)})
    first = Window.partitionBy("_key", "_block").orderBy("_minute")
    minutes = cut_lineage(minutes.select("_key", "_minute", "_block", F.first("_before").over(first).alias("_before"),
                                         F.first("_before_n").over(first).alias("_before_n")))
    same = F.col(key).eqNullSafe(F.col("_key")) & (minute == F.col("_minute"))
    return df.join(broadcast_if_small(minutes), same).drop("_key", "_minute")


def order_blocks(df: DataFrame, order: list[str], rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with ``_block``, the number of each row's part when all rows in ``order`` are cut into parts of about
    ``rows`` rows. Each part has a task of its own, so a task's memory does not grow with ``df``."""
    parts = df.count() // rows + 1
    # Parts are cut by a sample of the rows, so they are stored before anything is counted by them.
    cut = cut_lineage(df.repartitionByRange(parts, *order).withColumn("_block", F.spark_partition_id()))
    return cut.repartitionById(parts, F.col("_block"))


def running_total(df: DataFrame, key: str = "region", ts: str = "ts", measure: str = "consumption", rows: int = BLOCK_ROWS) -> DataFrame:
    """Cumulative exact sum per key in time order; rows with equal timestamps share one total."""
    x = exact(nan_to_null(measure))
    joined = time_blocks(df, key, ts, x, rows).withColumn("_x", x)
    inside = Window.partitionBy(key, "_block").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.sum("_x").over(inside), F.lit(0))
    seen = F.coalesce(F.col("_before_n"), F.lit(0)) + F.count("_x").over(inside)
    return joined.select(*df.columns, F.when(seen > 0, F.round(total, 2).cast("double")).alias("running_total"))


def moving_average(
    df: DataFrame,
    k: int = 4,
    key: str = "region",
    ts: str = "ts",
    tie: str = "reading_id",
    measure: str = "consumption",
    name: str = "moving_avg_5",
    rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Exact mean of this row and up to ``k`` rows before it per key, ordered by (ts, tie)."""
    order = [ts, tie]
    w = lookback_window(order, [key]).rowsBetween(-k, 0)
    x = exact(nan_to_null(measure))
    col = F.round(F.avg(x).over(w), 2).cast("double")
    blocks = time_blocks(df, key, ts, x, rows).drop("_before", "_before_n")
    return with_lookback(blocks, order, F.col("_block"), k, {name: col}, partition=[key]).drop("_block")


def consumption_rank(
    df: DataFrame, key: str = "region", measure: str = "consumption", name: str = "consumption_rank"
) -> DataFrame:
    """1 + rows of the same key with a strictly greater value; null values rank after all values."""
    x = nan_to_null(measure)
    # Null values of a key would all meet in one task of the join below, so they are dealt out.
    spread = F.when(x.isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(NULL_PARTS))).otherwise(0)
    base = df.withColumn("_v", x).withColumn("_part", spread)
    distinct = base.groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_n"))
    valued = distinct.where(F.col("_v").isNotNull()).withColumn("_b", F.floor("_v"))
    buckets = valued.groupBy(key, "_b").agg(F.sum("_n").alias("_bn"))
    higher = Window.partitionBy(key).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        F.col(key).alias("_bk"),
        F.col("_b").alias("_bb"),
        F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_above"),
        F.sum("_bn").over(Window.partitionBy(key)).alias("_nonnull"),
    )
    in_bucket = Window.partitionBy("_k", "_b").orderBy(F.col("_v").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        valued.withColumnRenamed(key, "_k")
        .join(buckets, [F.col("_k").eqNullSafe(F.col("_bk")), F.col("_b") == F.col("_bb")])
        .select("_k", "_v", (1 + F.col("_above") + F.coalesce(F.sum("_n").over(in_bucket), F.lit(0))).alias("_rank"))
    )
    null_rank = buckets.groupBy("_bk").agg(F.max("_nonnull").alias("_nn")).select(
        F.col("_bk").alias("_k"), F.lit(None).cast("double").alias("_v"), (F.col("_nn") + 1).alias("_rank")
    )
    parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(NULL_PARTS - 1).cast("bigint")))
    null_rank = null_rank.withColumn("_part", parts)
    all_ranks = ranks.withColumn("_part", F.lit(0).cast("bigint")).unionByName(null_rank)
    cond = (base[key].eqNullSafe(all_ranks["_k"]) & base["_v"].eqNullSafe(all_ranks["_v"])
            & (base["_part"] == all_ranks["_part"]))
    out = base.join(all_ranks, cond, "left")
    rank = F.coalesce(all_ranks["_rank"], F.lit(1))
    return out.select(*[base[c] for c in df.columns], rank.cast("int").alias(name))


def top_per_group(
    df: DataFrame, k: int = 3, key: str = "region", measure: str = "consumption", name: str = "rnk"
) -> DataFrame:
    """Rows whose rank by descending value within the key is at most ``k`` (ties kept)."""
    x = nan_to_null(measure)
    valued = df.withColumn("_v", x).where(F.col("_v").isNotNull())
    w = Window.partitionBy(key).orderBy(F.col("_v").desc())
    return valued.withColumn(name, F.rank().over(w)).where(F.col(name) <= k).drop("_v")
