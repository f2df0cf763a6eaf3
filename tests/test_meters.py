"""Jobs on single meters and regions over made-up rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlake.plans import forecast, meters
from meterlake.schemas import METER_INTERVALS, READING_CORRECTIONS, READINGS

NAN = float("nan")


def _hours(*values, start=dt.datetime(2025, 10, 1)):
    return [(start + dt.timedelta(hours=h), x) for h, x in values]


def test_missing_hours_take_the_median_of_their_hour_of_day_or_of_the_meter(spark):
    rows = [(1, t, x) for t, x in _hours((0, 1.0), (24, 3.0), (48, NAN), (50, 8.0), (74, 6.0), (73, -2.0))]
    rows += [(1, rows[0][1], 1.0), (2, dt.datetime(2025, 10, 1), None), (2, dt.datetime(2025, 10, 1, 2), NAN), (3, dt.datetime(2025, 10, 1), 0.0)]
    got = {(r.meter_id, int((r.read_at - dt.datetime(2025, 10, 1)).total_seconds()) // 3600): (r.consumption, r.estimated)
           for r in meters.completed_series(spark.createDataFrame(rows, METER_INTERVALS)).collect()}
    assert len(got) == 75 + 3 + 1
    assert got[1, 0] == (1.0, 0) and got[1, 48] == (2.0, 1) and got[1, 72] == (2.0, 1)
    assert got[1, 2] == (7.0, 1)  # hour 2: 8 and 6
    assert got[1, 1] == got[1, 73] == (4.5, 1)  # hour 1 was never measured: median of 1, 3, 6, 8
    assert [got[2, h] for h in range(3)] == [(None, 1)] * 3 and got[3, 0] == (0.0, 0)


@pytest.fixture(scope="module")
def weekly_readings(spark):
    rows = []
    for h in range(168 * 6):
        t = dt.datetime(2025, 10, 1) + dt.timedelta(hours=h)
        rows += [(len(rows), t, "North", "G", 100.0 + 10 * t.hour + (50 if t.weekday() > 4 else 0), 1.0, 1.0), (len(rows) + 1, t, "South", "G", 5.0, 1.0, 1.0)]
    return spark.createDataFrame(rows, READINGS)


def test_forecast_finds_the_weekly_pattern(spark, weekly_readings):
    loads = forecast.hourly_load(weekly_readings.union(weekly_readings.limit(10)))
    start = loads.agg(F.max("hour")).first()[0] + 1 - forecast.WEEK
    both = forecast.week_ahead(loads, start).join(loads, ["region", "hour"]).collect()
    assert len(both) == 4 * forecast.WEEK
    assert all(abs(r.forecast - r.load) < 1e-6 for r in both)


def test_forecast_does_not_read_the_hours_that_it_forecasts(spark, weekly_readings):
    loads = forecast.hourly_load(weekly_readings)
    start = loads.agg(F.max("hour")).first()[0] + 1 - forecast.WEEK
    changed = loads.withColumn("load", F.when(F.col("hour") >= start, 7.0).otherwise(F.col("load")))
    assert sorted(forecast.week_ahead(loads, start).collect()) == sorted(forecast.week_ahead(changed, start).collect())


def test_forecast_errors_beat_the_repeated_week(spark, mid_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(forecast, "run_folder", lambda spark, job: str(tmp_path))
    got = forecast.demand_forecast(spark, mid_dir)
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert got.count() == 4 * forecast.WEEK == spark.read.parquet(f"{tmp_path}/next_week").count()
    assert errors.forecast_error < errors.repeated_week_error


def test_trusted_readings_of_made_up_rows(spark):
    t, later = dt.datetime(2025, 10, 1), dt.datetime(2025, 11, 1)
    rows = [(1, t, "North", "G1", 5.0, 230.0, 50.0), (4, t, "North", "G1", 5.0, 230.0, 50.0), (4, t, "North", "G1", 5.0, 230.0, 50.0),
            (2, t, "north", "G2", NAN, 230.0, 50.0), (3, t, None, "G9", 5.0, 230.0, 50.0), (5, t, None, "G1", -1.0, None, NAN)]
    fixes = [(4, 7.0, later, "a"), (1, 6.0, t, "b"), (2, 8.0, t, None), (2, NAN, later, None), (5, None, later, None)]
    grids = [(1, "G1", "East"), (2, "G2", "South"), (3, "G2", "West")]
    got = meters.trusted_readings(
        spark.createDataFrame(rows, READINGS), spark.createDataFrame(fixes, READING_CORRECTIONS),
        spark.createDataFrame(grids, "grid_key long, grid_code string, region_name string")).collect()
    told = {r.reading_id: (r.region, r.consumption, r.corrected, r.region_recovered, r.repeats, r.reasons) for r in got}
    assert told == {
        1: ("North", 7.0, 1, 0, 2, []), 2: ("South", 8.0, 1, 1, 0, []), 3: (None, 5.0, 0, 0, 0, ["unknown region"]),
        5: ("East", -1.0, 0, 1, 0, ["no positive consumption", "no voltage", "no frequency"])}


def test_repeated_readings_are_kept_once_and_recorded(spark, monkeypatch, tmp_path):
    t = dt.datetime(2025, 10, 1)
    rows = [(5, t, "North", "G1", 5.0, 230.0, 50.0), (3, t, "North", "G1", 5.0, 230.0, 50.0), (3, t, "North", "G1", 5.0, 230.0, 50.0),
            (9, t, "North", "G1", 5.0, 230.0, 50.0), (9, t, "North", "G1", 5.0, 230.0, 50.0), (4, t, "north", "G1", 5.0, 230.0, 50.0),
            (7, t, None, None, NAN, None, 50.0), (6, t, None, None, NAN, None, 50.0), (8, t, None, None, None, None, 50.0)]
    spark.createDataFrame(rows, READINGS).write.parquet(f"{tmp_path}/tables/meter_readings.parquet")
    monkeypatch.setattr(meters, "run_folder", lambda spark, job: f"{tmp_path}/{job}")
    got = meters.deduplicate_readings(spark, f"{tmp_path}/tables")
    stored = lambda name: spark.read.parquet(f"{tmp_path}/deduplicate_readings/{name}")
    assert got.columns == READINGS.names and sorted(r.reading_id for r in got.collect()) == [3, 4, 6, 8]
    assert sorted(map(tuple, stored("readings").select("reading_id", "copies").collect())) == [(3, 5), (4, 1), (6, 2), (8, 1)]
    assert sorted(map(tuple, stored("removed").collect())) == [(3, 3), (5, 3), (7, 6), (9, 3), (9, 3)]
    # Only repeated readings are looked up again.
    assert sorted(r.kept_id for r in stored("groups").collect()) == [3, 6]
