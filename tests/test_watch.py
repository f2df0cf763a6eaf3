"""Voltage episodes, level shifts, load segments, baseline alerts and daily totals over made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from meterlake.operators import windows
from meterlake.plans import loads, meters
from meterlake.schemas import METER_INTERVALS, READING_LOADS, READINGS, STREAM_MESSAGES
from meterlake.streaming import baseline

T0 = dt.datetime(2025, 10, 1)
NAN = float("nan")


@pytest.mark.parametrize("block_rows", [2, 7, 100_000])
def test_episodes_span_blocks_of_any_size(spark, block_rows):
    rng = random.Random(3)
    rows = [(i, T0 + dt.timedelta(minutes=rng.randint(0, 90)), g, rng.choice([0.0, 219.9, 220.0, 230.0, 240.0, 250.0])) for i in range(120) for g in "AB"[i % 2]]
    rows += [(200 + i, T0 + dt.timedelta(minutes=i), "C", 100.0 + i) for i in range(30)]
    expected = []
    for g in "ABC":
        run = []
        for i, ts, _, v in sorted((r for r in rows if r[2] == g), key=lambda r: (r[1], r[0])) + [(None, None, g, 230.0)]:
            if v < 220 or v > 240:
                run.append((i, ts, v))
            elif run:
                expected.append((run[0][0], g, run[0][1], ts, len(run), min(r[2] for r in run), max(r[2] for r in run)))
                run = []
    df = spark.createDataFrame(rows, "reading_id long, ts timestamp_ntz, grid_code string, voltage double")
    assert sorted(map(tuple, meters.outside_episodes(df, 220.0, 240.0, block_rows).collect())) == sorted(expected)


@pytest.mark.parametrize("block_rows", [2, 7, 100_000])
def test_episodes_last_over_days(spark, block_rows):
    rng = random.Random(11)
    # Some days have no reading, some begin or end outside the band, some lie outside it as a whole.
    rows = [(i, T0 + dt.timedelta(hours=rng.randint(0, 24 * 40)), g, rng.choice([200.0, 210.0, 250.0, 230.0])) for i in range(150) for g in "AB"[i % 2]]
    rows += [(200 + d, T0 + dt.timedelta(days=d), "C", 230.0 if d in (0, 9) else 190.0 + d) for d in range(12)]
    got = meters.outside_episodes(spark.createDataFrame(rows, "reading_id long, ts timestamp_ntz, grid_code string, voltage double"), 220.0, 240.0, block_rows)
    expected = []
    for g in "ABC":
        ordered = sorted((r[1], r[0], r[3]) for r in rows if r[2] == g)
        for outside, run in itertools.groupby(range(len(ordered)), lambda k: not 220 <= ordered[k][2] <= 240):
            run = [*run]
            if outside:
                values, following = [ordered[k][2] for k in run], ordered[run[-1] + 1:]
                expected.append((ordered[run[0]][1], g, ordered[run[0]][0], following[0][0] if following else None, len(run), min(values), max(values)))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_episodes_order_only_what_meets_the_end_of_a_day(spark, monkeypatch):
    ordered = []
    monkeypatch.setattr(meters, "order_blocks", lambda df, order, rows: ordered.append(df.count()) or windows.order_blocks(df, order, rows))
    # 3 days with 400 readings each, every second one outside the band.
    rows = [(i, T0 + dt.timedelta(days=i // 400, minutes=i % 400), "A", 250.0 if i % 2 else 230.0) for i in range(1200)]
    rows = spark.createDataFrame(rows, "reading_id long, ts timestamp_ntz, grid_code string, voltage double")
    assert meters.outside_episodes(rows, 220.0, 240.0).count() == 600
    assert ordered == [6]


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_voltage_episodes_leave_out_repeats_and_unknown_voltages(spark, tmp_path):
    at = lambda h: T0 + dt.timedelta(hours=h)
    rows = [(i, at(h), "North", grid, 1.0, voltage, None) for i, h, grid, voltage in (
        (1, 0, "G", 200.0), (2, 1, "G", None), (3, 2, "G", NAN), (4, 3, "G", 210.0), (4, 3, "G", 210.0), (9, 3, "G", 210.0),
        (5, 30, "G", 230.0), (6, 31, "G", 250.0), (7, 0, None, 100.0), (8, 60, None, 230.0))]
    got = meters.voltage_episodes(spark, _table(spark, tmp_path / "some", "meter_readings", rows, READINGS))
    assert sorted(map(tuple, got.collect())) == [(1, "G", at(0), at(30), 2, 200.0, 210.0), (6, "G", at(31), None, 1, 250.0, 250.0)]
    assert meters.voltage_episodes(spark, _table(spark, tmp_path / "none", "meter_readings", rows[-2:], READINGS)).count() == 0


def test_level_shift_of_steady_meters(spark, tmp_path):
    day = lambda m, d, x, hours=24: [(m, T0 + dt.timedelta(days=d, hours=h), x) for h in range(hours)]
    rows = [r for d in range(20) for r in day(1, d, 2.0 if d < 9 else 5.0) + day(2, d, 3.0)]
    rows += [r for d in range(13) for r in day(3, d, float(d))]  # too few days for two parts
    # Two equal steps: the earlier one counts. Days with few values are left out.
    rows += [r for d in range(21) for r in day(4, d, 4.0 if 7 <= d < 14 else 1.0)] + day(4, 30, 900.0, 17) + [(4, T0, 1.0), (4, T0 + dt.timedelta(days=31), NAN)]
    got = {r.meter_id: tuple(r)[1:] for r in meters.meter_level_shifts(spark, _table(spark, tmp_path, "meter_intervals", rows, METER_INTERVALS)).collect()}
    assert set(got) == {1, 4}
    assert got[1] == (dt.date(2025, 10, 10), 2.0, 5.0, pytest.approx(1.0))
    assert got[4] == (dt.date(2025, 10, 8), 1.0, 2.5, pytest.approx(0.25))


def test_segments_follow_the_shape_of_the_day(spark):
    rng = random.Random(5)
    peaks = {0: 3, 1: 9, 2: 14, 3: 20}
    rows = []
    for i in range(80):
        kind = min(i // 12, 3)
        size = rng.choice([1.0, 50.0])
        rows.append((i, [size * ((10 if h == peaks[kind] else 1) + rng.random() / 10) for h in range(24)]))
    rows += [(100, [0.0] * 24), (101, [None] + [1.0] * 23)]
    profiles = spark.createDataFrame(rows, "meter_id long, profile array<double>")
    placed, centres = meters.load_segments(profiles)
    got = {r.meter_id: r for r in placed.collect()}
    assert got[100].segment is got[101].segment is got[100].distance is None
    kinds = [{got[i].segment for i in range(80) if min(i // 12, 3) == k} for k in range(4)]
    assert all(len(k) == 1 for k in kinds) and kinds[3] == {1} and len(set.union(*kinds)) == 4
    assert max(got[i].distance for i in range(80)) < 0.05
    assert [r.meters for r in centres.orderBy("segment").collect()] == [44, 12, 12, 12]


def test_segments_of_few_shapes_and_of_no_meters(spark):
    same = spark.createDataFrame([(i, [float(1 + (h == i % 2)) for h in range(24)]) for i in range(5)], "meter_id long, profile array<double>")
    assert sorted((r.meter_id, r.segment, r.distance) for r in meters.load_segments(same)[0].collect()) == [
        (i, 1 + i % 2, pytest.approx(0.0)) for i in range(5)]
    assert meters.load_segments(same.limit(0))[0].count() == 0


def test_daily_totals_do_not_depend_on_the_runs(spark, tmp_path):
    row = lambda seq, day, x, region="North": (seq, "append", None, None, T0 + dt.timedelta(days=day), region, x, None, None)
    rows = [row(1, 0, 1.1), row(1, 0, 1.1), row(2, 0, 2.2), row(2, 1, 5.0), row(3, 1, NAN), row(3, 0, -1.0), row(4, 0, 0.3), row(4, 0, 7.0, None)]
    df = spark.createDataFrame(rows, READING_LOADS)
    whole = loads.update_daily_totals(df, f"{tmp_path}/whole").collect()
    for upto in (1, 3, 4, 4):
        parts = loads.update_daily_totals(df.where(F.col("load_seq") <= upto), f"{tmp_path}/parts")
    assert sorted(parts.collect()) == sorted(whole)
    told = {(r.load_seq, r.day.day): tuple(map(lambda x: x if x is None else float(x), r[3:])) for r in whole}
    assert told == {(1, 1): (2, 2.2, None, 2.2), (2, 1): (1, 2.2, 2.2, 4.4), (2, 2): (1, 5.0, None, 5.0), (4, 1): (1, 0.3, 4.4, 4.7)}
    assert {r.day.day: float(r.total_kwh) for r in loads.daily_totals(spark, f"{tmp_path}/parts").collect()} == {1: 4.7, 2: 5.0}


def test_baseline_alerts_stand_once_after_a_restart(spark, tmp_path):
    history = [(i, T0 + dt.timedelta(days=i, hours=h), "North", "G", x + i % 2, 1.0, 1.0) for i in range(10) for h, x in ((3, 10.0),)]
    history += [(50 + i, T0 + dt.timedelta(days=i, hours=12), "North", "G", 300.0 + i % 2, 1.0, 1.0) for i in range(10)]
    history += [(80 + i, T0, "South", "G", 5.0, 1.0, 1.0) for i in range(3)] + [(90, T0, "North", "G", 900.0, 1.0, 1.0)]
    known = baseline.hourly_baseline(spark.createDataFrame(history + history[:4], READINGS))
    message = lambda i, hour, region, x: (i, f"2025-11-01 {hour:02d}:00:00", region, x, 1.0)
    first = [message(0, 3, "North", 300.0), message(1, 12, "North", 300.0), message(2, 0, "South", 80.0), (3, "no time", "North", 300.0, 1.0)]
    second = [message(4, 12, "North", 10.0), message(5, 3, "North", NAN), message(6, 3, "Nowhere", 300.0)]
    for k, rows in enumerate([first, second, []]):
        if rows:
            _table(spark, tmp_path / "topic", f"part{k}", rows, STREAM_MESSAGES)
        stream = spark.readStream.schema(STREAM_MESSAGES).parquet(f"{tmp_path}/topic/*.parquet")
        alerts = baseline.baseline_alerts(stream, known, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")
    got = {r.msg_offset: r for r in alerts.collect()}
    assert alerts.count() == 2 and set(got) == {0, 4}
    assert got[0].expected_kwh == 10.5 and got[0].zscore > 3 and got[4].zscore < -3
