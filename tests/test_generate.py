"""The readings generator: row count, time grid, bounds, and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterlake.sources.generate import generate_readings


def test_generated_readings_follow_their_profile(spark):
    df = generate_readings(spark, 5000, seed=7, start=dt.datetime(2025, 1, 1))
    row = df.agg(F.count(F.lit(1)), F.min("ts"), F.max("ts"), F.min("consumption"), F.min("voltage"),
                 F.max("voltage"), F.min("frequency"), F.max("frequency"), F.countDistinct("region")).first()
    assert row[0] == 5000 and row[1] == dt.datetime(2025, 1, 1) and row[2] == dt.datetime(2025, 1, 1) + dt.timedelta(
        minutes=4999)
    assert row[3] >= 50.0 and 220.0 <= row[4] and row[5] <= 240.0 and 49.5 <= row[6] and row[7] <= 50.5
    assert row[8] == 4
    peak = df.where(F.hour("ts").between(8, 20)).agg(F.avg("consumption")).first()[0]
    off = df.where(~F.hour("ts").between(8, 20)).agg(F.avg("consumption")).first()[0]
    assert 330 < peak < 370 and 175 < off < 200


def test_generation_does_not_depend_on_partitioning(spark):
    a = generate_readings(spark, 3000, seed=3, profile="uniform", partitions=1).collect()
    b = generate_readings(spark, 3000, seed=3, profile="uniform", partitions=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(50.0 <= r["consumption"] <= 600.0 and 210.0 <= r["voltage"] <= 245.0 for r in a)
