"""The distributed order recipes equal the single-task windows they replace."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from meterlake.operators.ordering import id_block, lookback_window, with_lookback, with_position
from meterlake.operators.quality import late_flag


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    ids, rows, next_id = [], [], 1
    for _ in range(n):
        next_id += rnd.choice([1, 1, 2, 50, 1000])
        ids.append(next_id)
    for i in ids:
        copies = 2 if rnd.random() < 0.05 else 1
        value = rnd.choice([None, 1.0, 2.0, 10.0, rnd.uniform(0, 100)])
        region = rnd.choice(["a", "b", None])
        for _ in range(copies):
            rows.append((i, rnd.randint(0, 50), region, value))
    return rows


def test_lookback_blocks_equal_the_global_window(spark):
    df = spark.createDataFrame(_rows(), "id long, t long, region string, x double")
    for size in (1, 7, 100, 1 << 20):
        w = lookback_window(["id"]).rowsBetween(-4, 0)
        got = with_lookback(df, ["id"], id_block("id", size), 4,
                            {"m": F.avg("x").over(w), "p": F.lag("t", 1).over(lookback_window(["id"]))})
        ref = df.withColumns({
            "m": F.avg("x").over(Window.orderBy("id").rowsBetween(-4, 0)),
            "p": F.lag("t", 1).over(Window.orderBy("id")),
        })
        # Copies share an id, so compare multisets of whole rows.
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, ref.collect()), key=str), size


def test_lookback_per_partition_equals_partitioned_window(spark):
    df = spark.createDataFrame(_rows(seed=3), "id long, t long, region string, x double")
    w = lookback_window(["t", "id"], ["region"]).rowsBetween(-3, 0)
    got = with_lookback(df, ["t", "id"], F.floor(F.col("t") / 5), 3, {"m": F.sum("x").over(w)}, partition=["region"])
    ref = df.withColumn("m", F.sum("x").over(Window.partitionBy("region").orderBy("t", "id").rowsBetween(-3, 0)))
    # Rows tied on (t, id) are copies; compare per row key with the multiset of values.
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, ref.collect()), key=str)


def test_positions_are_dense_and_follow_the_order(spark):
    df = spark.createDataFrame(_rows(seed=11), "id long, t long, region string, x double")
    for parts in (1, 3, 8):
        got = with_position(df, [F.col("t").asc(), F.col("id").asc()], "pos", partitions=parts).toPandas()
        got = got.sort_values("pos")
        assert list(got["pos"]) == list(range(1, len(got) + 1))
        pairs = list(zip(got["t"], got["id"]))
        assert pairs == sorted(pairs)


def test_late_flag_uses_previous_row_in_id_order(spark):
    rows = [(1, 10), (2, 5), (2, 5), (4, 5), (9, 4), (20, 30)]
    df = spark.createDataFrame(rows, "reading_id long, ts long")
    got = sorted((r["reading_id"], r["_late"]) for r in late_flag(df, block_size=3).collect())
    assert got == [(1, False), (2, False), (2, True), (4, False), (9, True), (20, False)]


def test_id_positions_are_dense_and_follow_the_id(spark):
    from meterlake.operators.ordering import with_id_position

    df = spark.createDataFrame(_rows(seed=13), "id long, t long, region string, x double")
    for size in (1, 5, 1 << 20):
        got = with_id_position(df, "id", "pos", block_size=size).toPandas().sort_values("pos")
        assert list(got["pos"]) == list(range(1, len(got) + 1))
        assert list(got["id"]) == sorted(got["id"])


def test_time_windows_of_a_dense_hour_use_many_blocks(spark):
    from meterlake.operators import windows

    rnd = random.Random(5)
    # One made-up hour holds nearly all readings of a region.
    rows = [(i, f"2025-10-01 0{rnd.choice([1, 1, 1, 1, 7])}:{rnd.randrange(60):02d}:00", rnd.choice(["a", "a", None]), float(rnd.randint(0, 99))) for i in range(500)]
    df = spark.createDataFrame(rows, "reading_id long, t string, region string, consumption double").withColumn(
        "ts", F.col("t").cast("timestamp_ntz")).drop("t")
    blocks = windows.time_blocks(df, "region", "ts", F.col("consumption"), rows=20)
    assert blocks.groupBy("region", "_block").count().agg(F.max("count")).first()[0] < 60
    in_order = Window.partitionBy("region").orderBy("ts")
    for got, want in (
            (windows.running_total(df, rows=20), F.sum("consumption").over(in_order)),
            (windows.moving_average(df, rows=20), F.round(F.avg("consumption").over(in_order.orderBy("ts", "reading_id").rowsBetween(-4, 0)), 2))):
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, df.withColumn("w", want).collect()), key=str)


def test_order_blocks_are_even_and_in_tasks_of_their_own(spark):
    from meterlake.operators import windows

    # One key sends nearly everything, and within the same second.
    df = spark.range(20_000).select(F.when(F.col("id") % 50 > 0, "a").otherwise("b").alias("key"), (F.hash("id") % 3).alias("ts"), "id")
    blocks = windows.order_blocks(df, ["key", "ts", "id"], rows=1000)
    held = blocks.groupBy("_block", F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("n"), F.min(F.struct("key", "ts", "id")).alias("first"), F.max(F.struct("key", "ts", "id")).alias("last"))
    held = held.orderBy("_block").collect()
    assert sum(r.n for r in held) == 20_000 and max(r.n for r in held) < 3000
    assert len({r.task for r in held}) == len({r._block for r in held}) == len(held) > 10
    assert all(a.last < b.first for a, b in zip(held, held[1:]))
