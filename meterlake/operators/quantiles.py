"""Exact quantiles with linear interpolation, computed in two distributed passes.

Spark's ``percentile`` keeps every distinct value of a group in one task; a region holding a third
of all readings, with unrounded values, would not fit. Here:

1. values are counted per (group, bucket), with ``bucket = floor(value / width)``: a small table,
   which is stored so that everything that follows from it reads the input no more;
2. a running count over that table locates, for every needed rank, the bucket that holds it;
3. only rows of those few buckets are read again, reduced to (value, count) pairs, and a running
   count inside each bucket picks the value at the rank.

Each quantile at probability p interpolates between the values at 0-based ranks floor(p(n-1)) and
ceil(p(n-1)), as ``percentile`` does. No step holds a whole group: the largest piece of work is the
distinct values of one bucket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numeric import nan_to_null
from meterlake.operators.joins import broadcast_if_small
from meterlake.session import cut_lineage

#: Bucket width that spreads grid frequencies (49.5 to 50.5 Hz) as well as consumption over many buckets.
WIDTH = 1 / 32


def _on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols], F.lit(True))


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    keys: list[str] | None = None,
    width: float = WIDTH,
    name: str = "quantiles",
) -> DataFrame:
    """One row per group with values: ``keys`` and ``name`` = array of the quantiles in ``probs`` order.

    Null and NaN values are left out; a group without values has no row.
    """
    keys = list(keys or [])
    x = df.select(*keys, nan_to_null(value).alias("_v")).where(F.col("_v").isNotNull())
    x = x.withColumn("_b", F.floor(F.col("_v") / F.lit(width)))

    # Pass 1: counts per bucket, and the rows before each bucket.
    buckets = cut_lineage(x.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_bn")))
    in_group = Window.partitionBy(*keys)
    buckets = buckets.withColumns({
        "_before": F.coalesce(F.sum("_bn").over(in_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)),
        "_n": F.sum("_bn").over(in_group),
    })

    # The two ranks each probability needs, per group.
    pos = [F.lit(p) * (F.col("_n") - 1) for p in probs]
    needs = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"), rank.cast("long").alias("r"), p_pos.alias("pos"))
        for i, p_pos in enumerate(pos)
        for side, rank in ((0, F.floor(p_pos)), (1, F.ceil(p_pos)))
    ])
    targets = buckets.select(*keys, "_n").distinct().select(*keys, "_n", F.explode(needs).alias("t")).select(
        *keys, "_n", "t.*")

    # The bucket holding rank r is the last bucket that starts at or before r: interleave bucket
    # starts and ranks in one running order and carry the latest bucket forward.
    starts = buckets.select(*keys, F.col("_before").alias("_at"), F.lit(0).alias("_kind"), "_b", "_before",
                            F.lit(None).cast("int").alias("i"), F.lit(None).cast("int").alias("side"),
                            F.lit(None).cast("double").alias("pos"), F.lit(None).cast("long").alias("_n"))
    asks = targets.select(*keys, F.col("r").alias("_at"), F.lit(1).alias("_kind"),
                          F.lit(None).cast("long").alias("_b"), F.lit(None).cast("long").alias("_before"),
                          "i", "side", "pos", "_n")
    running = Window.partitionBy(*keys).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    located = starts.unionByName(asks).withColumns({
        "_hb": F.last("_b", ignorenulls=True).over(running),
        "_hbefore": F.last("_before", ignorenulls=True).over(running),
    }).where(F.col("_kind") == 1).select(
        *keys, "i", "side", "pos", "_n", F.col("_at").alias("r"), F.col("_hb").alias("_b"),
        F.col("_hbefore").alias("_before"))

    # Pass 2: distinct values of the located buckets only, with their rank ranges. The located table
    # holds at most two rows per probability and group; broadcast, it filters the input without a shuffle.
    wanted = broadcast_if_small(located.select(*keys, "_b").distinct())
    picked = x.join(wanted, _on(x, wanted, keys) & (x["_b"] == wanted["_b"]), "left_semi")
    values = picked.groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    inside = Window.partitionBy(*keys, "_b").orderBy("_v")
    values = values.withColumn("_upto", F.sum("_c").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    v = values.alias("v")
    t = located.alias("t")
    cond = _on(v, t, keys) & (F.col("v._b") == F.col("t._b")) & \
        (F.col("t.r") - F.col("t._before") < F.col("v._upto")) & \
        (F.col("t.r") - F.col("t._before") >= F.col("v._upto") - F.col("v._c"))
    hits = t.join(v, cond).select(*[F.col(f"t.{k}").alias(k) for k in keys], "t.i", "t.side", "t.pos", "v._v")

    # Interpolate between the two ranks of each probability.
    per_prob = hits.groupBy(*keys, "i", "pos").agg(
        F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("_hi"),
    )
    frac = F.col("pos") - F.floor("pos")
    q = F.when(frac == 0, F.col("_lo")).otherwise((1 - frac) * F.col("_lo") + frac * F.col("_hi"))
    per_prob = per_prob.withColumn("_q", q)
    ordered = F.sort_array(F.collect_list(F.struct("i", "_q")))
    return per_prob.groupBy(*keys).agg(ordered.alias("_qs")).select(
        *keys, F.transform("_qs", lambda s: s["_q"]).alias(name))
