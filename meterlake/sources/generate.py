"""Synthetic readings for load tests, built in parallel by Spark.

Row ``i`` lies ``i`` minutes after ``start``. Every random draw is a hash of ``(i, seed, draw)``,
so a row's values do not depend on how the range is partitioned or how many executors build it.

Two profiles:

* ``"daily"``: consumption ``max(50, base + normal(0, 60))`` with base 350 in peak hours (8-20)
  and 180 otherwise, voltage uniform in [220, 240], frequency uniform in [49.5, 50.5];
* ``"uniform"``: consumption uniform in [50, 600], voltage uniform in [210, 245], frequency as above.

The region is drawn uniformly from the four valid regions. Values are rounded to 2, 1 and 3
decimals like the exported readings.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.levels import is_peak
from meterlake.operators.quality import VALID_REGIONS


def _uniform(i: Column, seed: int, draw: int) -> Column:
    """A uniform draw in (0, 1) from a 64-bit hash of (row, seed, draw)."""
    h = F.xxhash64(i, F.lit(seed), F.lit(draw))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def generate_readings(
    spark: SparkSession,
    n: int,
    seed: int = 42,
    start: dt.datetime = dt.datetime(2025, 10, 1),
    profile: str = "daily",
    partitions: int | None = None,
) -> DataFrame:
    """``n`` readings in the canonical reading schema (``grid_code`` is null)."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    i = F.col("id")
    ts = F.timestamp_add("MINUTE", i, F.lit(start).cast("timestamp_ntz"))
    region = F.element_at(F.array(*[F.lit(r) for r in VALID_REGIONS]), (F.pmod(F.xxhash64(i, F.lit(seed), F.lit(0)),
                                                                            F.lit(4)) + 1).cast("int"))
    u1, u2 = _uniform(i, seed, 1), _uniform(i, seed, 2)
    if profile == "daily":
        normal = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
        base = F.when(is_peak(ts) == 1, F.lit(350.0)).otherwise(F.lit(180.0))
        consumption = F.greatest(F.lit(50.0), base + normal * 60.0)
        voltage = 220.0 + _uniform(i, seed, 3) * 20.0
    elif profile == "uniform":
        consumption = 50.0 + u1 * 550.0
        voltage = 210.0 + _uniform(i, seed, 3) * 35.0
    else:
        raise ValueError(f"unknown profile {profile!r}")
    frequency = 49.5 + _uniform(i, seed, 4)
    return ids.select(
        (i + 1).alias("reading_id"),
        ts.cast("timestamp_ntz").alias("ts"),
        region.alias("region"),
        F.lit(None).cast("string").alias("grid_code"),
        F.round(consumption, 2).alias("consumption"),
        F.round(voltage, 1).alias("voltage"),
        F.round(frequency, 3).alias("frequency"),
    )
