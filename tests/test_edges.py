"""Edge cases of the shared rules, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meterlake.functions import levels as L
from meterlake.functions import time as TM
from meterlake.functions.numeric import exact_avg, exact_sum
from meterlake.operators import cleaning as C
from meterlake.operators import reports as R
from meterlake.operators import windows as W
from meterlake.schemas import READINGS

NAN = float("nan")


def readings_df(spark, rows):
    """Rows of (reading_id, ts, region, grid_code, consumption, voltage, frequency)."""
    return spark.createDataFrame(rows, READINGS)


def ts(h, m=0, s=0, us=0, day=1):
    return dt.datetime(2025, 10, day, h, m, s, us)


def test_load_level_rules_disagree_only_at_edges(spark):
    values = [(-5.0,), (0.0,), (150.0,), (200.0,), (250.0,), (300.0,), (400.0,), (400.01,), (None,), (NAN,)]
    df = spark.createDataFrame(values, "x double")
    got = df.select(
        L.load_level("x").alias("d"), L.load_level_left_closed("x").alias("l"), L.load_level_report("x").alias("r")
    ).collect()
    expected = [
        (None, "Low", "Low"), (None, "Low", "Low"), ("Low", "Low", "Low"), ("Low", "Normal", "Normal"),
        ("Normal", "Normal", "Normal"), ("Normal", "High", "High"), ("High", "Critical", "High"),
        ("Critical", "Critical", "Critical"), (None, None, None), (None, None, None),
    ]
    assert [tuple(r) for r in got] == expected


def test_peak_hours_include_hour_twenty(spark):
    df = spark.createDataFrame([(ts(7, 59, 59),), (ts(8),), (ts(20, 59, 59),), (ts(21),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(L.is_peak("t")).collect()] == [0, 1, 1, 0]


def test_rounding_is_half_away_from_zero_and_exact(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,)], "x double")
    assert [r[0] for r in df.select(F.round("x", 2)).collect()] == [1.01, -1.01, 2.68]
    # The mean of 0.1, 0.2 and 0.3 is exactly 0.2; the mean of 1.005 and 1.005 rounds up.
    means = spark.createDataFrame([(0.1,), (0.2,), (0.3,)], "x double").agg(exact_avg("x"), exact_sum("x")).first()
    assert tuple(means) == (0.2, 0.6)
    tie = spark.createDataFrame([(1.005,), (1.005,)], "x double").agg(exact_avg("x")).first()[0]
    assert tie == 1.01


def test_message_time_parsing_accepts_only_valid_times(spark):
    texts = ["2025-10-01 12:00:00", "2025-10-01T12:00:00.5", "2025-10-01 12:00:00.123456", "2025-02-30 10:00:00",
             "", "N/A", "1760000000", "2025-10-01 12:00:00.1234567", None]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = [r[0] for r in df.select(TM.parse_message_time("m")).collect()]
    assert got[:3] == [dt.datetime(2025, 10, 1, 12), dt.datetime(2025, 10, 1, 12, 0, 0, 500000),
                       dt.datetime(2025, 10, 1, 12, 0, 0, 123456)]
    assert got[3:] == [None] * 6
    with pytest.raises(Exception):
        df.select(TM.strict_message_time("m")).collect()


def test_text_parts_never_fail(spark):
    df = spark.createDataFrame([("2025-13-01 07:00:00",), ("yesterday",), ("",), ("1760000000",)], "m string")
    got = df.select(TM.text_piece_int("m", 6, 2), TM.text_piece_int("m", 12, 2), F.substring("m", 1, 10)).collect()
    assert [tuple(r) for r in got] == [(13, 7, "2025-13-01"), (None, None, "yesterday"), (None, None, ""),
                                       (0, None, "1760000000")]


def test_time_labels(spark):
    df = spark.createDataFrame([(ts(7, 5, 9, 999999),), (ts(19, 30),)], "t timestamp_ntz")
    got = df.select(TM.month_key("t"), TM.clock_label("t"), TM.hour_label("t"), TM.second_text("t")).collect()
    assert [tuple(r) for r in got] == [("2025-10", "07:05", "7:00", "2025-10-01 07:05:09"),
                                       ("2025-10", "19:30", "19:00", "2025-10-01 19:30:00")]


def test_constant_column_normalises_to_zero_and_single_row_zscore_is_null(spark):
    flat = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id long, consumption double")
    assert [r[0] for r in C.normalize_minmax(flat).select("consumption_normalized").collect()] == [0.0, 0.0]
    assert [r[0] for r in C.normalize_zscore(flat).select("consumption_zscore").collect()] == [0.0, 0.0]
    one = spark.createDataFrame([(1, 5.0)], "id long, consumption double")
    assert C.normalize_zscore(one).select("consumption_zscore").first()[0] is None


def test_cleaning_treats_nan_as_missing_and_keeps_zero_only_when_asked(spark):
    rows = [
        (1, ts(1), "North", "G", 10.0, 230.0, 50.0),
        (2, ts(2), "North", "G", 0.0, 230.0, 50.0),
        (3, ts(3), "North", "G", NAN, 230.0, 50.0),
        (4, ts(4), None, "G", 10.0, 230.0, 50.0),
        (5, ts(5), "", None, 10.0, 230.0, 50.0),
        (6, ts(6), "North", "G", -1.0, 230.0, 50.0),
    ]
    df = readings_df(spark, rows)
    assert sorted(r[0] for r in C.clean_readings(df).collect()) == [1, 5]
    assert sorted(r[0] for r in C.clean_readings(df, keep_zero=True).collect()) == [1, 2, 5]
    counts = C.cleaning_counts(df, ["region", "consumption"]).first()
    assert (counts["null_region"], counts["null_consumption"], counts["negative_rows"]) == (1, 1, 1)


def test_group_median_fills_only_groups_with_values(spark):
    rows = [(1, ts(1), "North", "G", 1.0, 1.0, 1.0), (2, ts(2), "North", "G", 4.0, 1.0, 1.0),
            (3, ts(3), "North", "G", None, 1.0, 1.0), (4, ts(4), "East", "G", None, 1.0, 1.0),
            (5, ts(5), None, "G", None, 1.0, 1.0), (6, ts(6), "north", "G", None, 1.0, 1.0)]
    out = {r["reading_id"]: (r["consumption"], r["filled"])
           for r in C.impute_group_median(readings_df(spark, rows), "consumption", "region").collect()}
    assert out[3] == (2.5, 1)
    assert out[4] == (None, 0) and out[5] == (None, 0) and out[6] == (None, 0)


def test_region_share_counts_null_means_as_zero(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 3.0), (None, None)], "region string, avg_usage double")
    got = {r["name"]: r["percent"] for r in R.region_share(df).collect()}
    assert got == {"a": 25.0, "b": 75.0, None: 0.0}
    zero = spark.createDataFrame([("a", 0.0), ("b", None)], "region string, avg_usage double")
    assert {r["name"]: r["percent"] for r in R.region_share(zero).collect()} == {"a": None, "b": None}


def test_rollup_levels_tell_subtotals_from_null_regions(spark):
    rows = [(1, ts(1), None, "G", 1.0, 1.0, 1.0), (2, ts(2), "North", "G", 2.0, 1.0, 1.0),
            (3, ts(3, day=2).replace(month=11), "North", "G", 4.0, 1.0, 1.0)]
    out = {(r["region"], r["month"], r["level"]): r["total_kwh"]
           for r in R.monthly_rollup(readings_df(spark, rows)).collect()}
    assert out[(None, "2025-10", 0)] == 1.0 and out[(None, None, 1)] == 1.0
    assert out[("North", None, 1)] == 6.0 and out[(None, None, 2)] == 7.0
    leaves = sum(v for (r, m, lvl), v in out.items() if lvl == 0 and r == "North")
    assert leaves == out[("North", None, 1)]


def test_rank_ties_and_nulls(spark):
    rows = [(1, ts(1), "N", "G", 5.0, 1.0, 1.0), (2, ts(2), "N", "G", 5.0, 1.0, 1.0),
            (3, ts(3), "N", "G", 3.0, 1.0, 1.0), (4, ts(4), "N", "G", None, 1.0, 1.0),
            (5, ts(5), "N", "G", NAN, 1.0, 1.0), (6, ts(6), None, "G", 2.0, 1.0, 1.0),
            (7, ts(7), "S", "G", None, 1.0, 1.0), (8, ts(8), "N", "G", 5.5, 1.0, 1.0)]
    out = {r["reading_id"]: r["consumption_rank"] for r in W.consumption_rank(readings_df(spark, rows)).collect()}
    assert out == {1: 2, 2: 2, 3: 4, 4: 5, 5: 5, 6: 1, 7: 1, 8: 1}


def test_running_total_shares_ties_and_waits_for_a_value(spark):
    rows = [(1, ts(1), "N", "G", None, 1.0, 1.0), (2, ts(2), "N", "G", 1.5, 1.0, 1.0),
            (3, ts(2), "N", "G", 2.5, 1.0, 1.0), (4, ts(5), "N", "G", 1.0, 1.0, 1.0),
            (5, ts(1), None, "G", 7.0, 1.0, 1.0)]
    out = {r["reading_id"]: r["running_total"] for r in W.running_total(readings_df(spark, rows)).collect()}
    assert out == {1: None, 2: 4.0, 3: 4.0, 4: 5.0, 5: 7.0}


def test_top_peaks_keep_ties(spark):
    rows = [(i, ts(i), "N", "G", v, 1.0, 1.0) for i, v in enumerate([9.0, 9.0, 8.0, 7.0, 7.0, 1.0], start=1)]
    out = sorted(r["rnk"] for r in W.top_per_group(readings_df(spark, rows), 3).collect())
    assert out == [1, 1, 3]


def test_describe_uses_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "consumption double")
    row = R.describe_measures(df, ["consumption"]).first()
    assert (row["p25"], row["p50"], row["p75"], row["count"]) == (1.75, 2.5, 4.75, 4)
    assert math.isclose(row["std"], 4.08, abs_tol=0.005)


def test_two_pass_quantiles_equal_percentile(spark):
    import random

    from meterlake.operators.quantiles import exact_quantiles

    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]),
             rnd.choice([None, NAN, round(rnd.uniform(-5, 30), rnd.choice([0, 1, 2, 7]))])) for _ in range(2000)]
    rows += [("single", 7.0), ("pair", 1.0), ("pair", 1.0), ("pair", 2.5)]
    df = spark.createDataFrame(rows, "k string, x double")
    probs = [0.0, 0.25, 0.5, 0.95, 0.99, 1.0]
    for width in (1.0, 0.25, 100.0):
        got = {r["k"]: r["quantiles"] for r in exact_quantiles(df, "x", probs, ["k"], width=width).collect()}
        ref = {r["k"]: r["q"] for r in df.where("x IS NOT NULL AND NOT isnan(x)").groupBy("k").agg(
            F.percentile("x", F.array(*[F.lit(p) for p in probs])).alias("q")).collect()}
        assert set(got) == set(ref)
        for k in ref:
            assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got[k], ref[k])), (width, k)


def test_message_time_parsing_ignores_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 9 March 2025 does not exist in New York; the zone-less time must stay as written.
        df = spark.createDataFrame([("2025-03-09 02:30:00.25",), ("2025-11-02T01:30:00",)], "m string")
        got = [r[0] for r in df.select(TM.parse_message_time("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2025, 3, 9, 2, 30, 0, 250000), dt.datetime(2025, 11, 2, 1, 30)]


def test_hour_keys_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30),), (dt.datetime(2025, 11, 2, 1, 59),)],
                                   "t timestamp_ntz")
        got = [r[0] for r in df.select(TM.hour_start("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2025, 3, 9, 2), dt.datetime(2025, 11, 2, 1)]


def test_labels_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30, 5, 1234),)], "t timestamp_ntz")
        got = df.select(TM.month_key("t"), TM.clock_label("t"), TM.second_text("t"), TM.micros_text("t"),
                        TM.weekday_name("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(got) == ("2025-03", "02:30", "2025-03-09 02:30:05", "2025-03-09 02:30:05.001234", "Sunday")
