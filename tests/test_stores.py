"""Sinks and stores: round trips, the versioned store, loads with defaults, corrections, batches."""

from __future__ import annotations

import datetime as dt
import math
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from meterlake.operators import loads as LD
from meterlake.schemas import READING_LOADS, READINGS
from meterlake.plans import star
from meterlake.sources import files, versioned
from meterlake.sources.tables import read_table
from meterlake.streaming.sources import read_sink

NAN = float("nan")


def _dir():
    return tempfile.mkdtemp(prefix="meterlake-store-")


def test_csv_round_trip_keeps_text_nulls_and_microseconds(spark):
    # Made-up rows with awkward text: commas, quotes and padding.
    rows = [
        (1, dt.datetime(2025, 10, 1, 1, 2, 3, 456789), ' East', 'GRD-0001', 1.5, None, 50.0),
        (2, dt.datetime(2025, 10, 1, 1, 2, 3), 'a, "quoted" name', None, NAN, 230.0, None),
        (3, dt.datetime(2025, 10, 1, 1, 2, 3, 1), 'West ', 'GRD-0002', -3.25, 231.5, 49.999),
    ]
    df = spark.createDataFrame(rows, READINGS)
    path = _dir() + "/csv"
    files.write_csv(df, path)
    back = sorted(files.read_csv(spark, path, READINGS).collect(), key=lambda r: r["reading_id"])
    assert [r["region"] for r in back] == [' East', 'a, "quoted" name', 'West ']
    assert back[0]["ts"] == dt.datetime(2025, 10, 1, 1, 2, 3, 456789)
    assert back[2]["ts"].microsecond == 1
    assert back[1]["consumption"] is None and back[0]["voltage"] is None and back[1]["grid_code"] is None


def test_csv_scan_fails_on_a_value_that_does_not_fit(spark):
    path = _dir() + "/bad"
    spark.createDataFrame([("1", "2025-10-01 00:00:00.000000", "North", "G", "abc", "", "")],
                          "a string, b string, c string, d string, e string, f string, g string").toDF(
        *[f.name for f in READINGS.fields]).write.option("header", "true").csv(path)
    try:
        files.read_csv(spark, path, READINGS).collect()
    except Exception:
        return
    raise AssertionError("a non-numeric consumption must fail the scan")


def test_partitioned_write_round_trip_and_pruned_scan(spark):
    rows = [(1, dt.datetime(2025, 10, 1), "North", "G", 1.0, 1.0, 1.0),
            (2, dt.datetime(2025, 10, 1), " East", "G", NAN, 1.0, 1.0),
            (3, dt.datetime(2025, 10, 1), "", "G", 2.0, 1.0, 1.0),
            (4, dt.datetime(2025, 10, 1), None, "G", 2.0, 1.0, 1.0),
            (5, dt.datetime(2025, 10, 1), "N/A", "G", 2.0, 1.0, 1.0)]
    path = _dir() + "/by_region"
    files.write_partitioned(spark.createDataFrame(rows, READINGS), path)
    back = files.read_partitioned(spark, path, READINGS, [f.name for f in READINGS.fields])
    got = {r["reading_id"]: r["region"] for r in back.collect()}
    assert got == {1: "North", 2: " East", 3: None, 4: None, 5: "N/A"}
    assert math.isnan([r for r in back.collect() if r["reading_id"] == 2][0]["consumption"])
    scan = back.where(F.col("region") == " East")
    assert [r["reading_id"] for r in scan.collect()] == [2]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()


def _loads(spark):
    t = dt.datetime(2025, 10, 1)
    base = ["ts", "region", "consumption"]
    rows = [
        (0, "WRITE", "first", base, t, "North", 1.0, None, None),
        (0, "WRITE", "first", base, t, "South", 2.0, None, None),
        (7, "SCHEMA_EVOLUTION", None, base + ["voltage"], t, "North", 3.0, 230.0, None),
        (9, "APPEND", "third", base + ["voltage", "frequency"], t, "East", 4.0, 231.0, 50.1),
    ]
    return spark.createDataFrame(rows, READING_LOADS)


def test_versioned_store_versions_history_and_time_travel(spark):
    store = _dir() + "/store"
    assert versioned.commit_loads(spark, _loads(spark), store) == 3
    assert versioned.commit_loads(spark, _loads(spark), store) == 0
    hist = [tuple(r) for r in versioned.load_history(spark, store).collect()]
    assert hist == [(0, "WRITE", 2, "first"), (1, "SCHEMA_EVOLUTION", 1, None), (2, "APPEND", 1, "third")]
    v0 = versioned.read_as_of(spark, store, 0)
    assert v0.columns == ["ts", "region", "consumption"] and v0.count() == 2
    v1 = versioned.read_as_of(spark, store, 1)
    assert v1.columns == ["ts", "region", "consumption", "voltage"] and v1.count() == 3
    latest = versioned.read_as_of(spark, store, None)
    assert latest.columns[-1] == "frequency" and latest.count() == 4
    assert versioned.read_as_of(spark, store, 99).count() == 4
    assert versioned.read_as_of(spark, store, -1).count() == 0


def test_append_with_defaults_numbers_after_the_target_and_fills_omitted_columns(spark):
    target = spark.createDataFrame([(41, dt.datetime(2025, 10, 1), "N", "G", 1.0, 1.0, 1.0)], READINGS)
    t = dt.datetime(2025, 10, 2)
    incoming = spark.createDataFrame([
        (5, "APPEND", None, ["ts", "region", "consumption"], t, "North", 2.0, 999.0, 999.0),
        (5, "APPEND", None, ["ts", "region", "consumption", "voltage"], t, "North", 1.0, None, 999.0),
        (6, "APPEND", None, ["ts", "region", "consumption"], t, None, 3.0, None, None),
        (6, "APPEND", None, ["ts", "region", "consumption"], t, "West", NAN, None, None),
    ], READING_LOADS)
    accepted, rejected = LD.append_with_defaults(target, incoming)
    got = [tuple(r)[:6] for r in accepted.orderBy("reading_id").collect()]
    assert got == [(42, t, "North", 1.0, None, 50.0), (43, t, "North", 2.0, 230.0, 50.0)]
    assert rejected.count() == 2


def test_corrections_latest_wins_then_larger_value(spark):
    readings = spark.createDataFrame([(1, dt.datetime(2025, 10, 1), "N", "G", 1.0, 1.0, 1.0),
                                      (1, dt.datetime(2025, 10, 1), "N", "G", 1.0, 1.0, 1.0),
                                      (2, dt.datetime(2025, 10, 1), "N", "G", 2.0, 1.0, 1.0)], READINGS)
    t1, t2 = dt.datetime(2025, 11, 1), dt.datetime(2025, 11, 2)
    corr = spark.createDataFrame([(1, 5.0, t1, "a"), (1, 7.0, t2, "b"), (1, 6.0, t2, None), (2, None, t2, "x"),
                                  (3, 9.0, t1, "orphan")],
                                 "reading_id long, consumption double, corrected_at timestamp_ntz, reason string")
    out, unmatched = LD.apply_corrections(readings, corr)
    got = sorted((r["reading_id"], r["consumption"], r["corrected"]) for r in out.collect())
    assert got == [(1, 7.0, 1), (1, 7.0, 1), (2, 2.0, 0)]
    assert [r["reading_id"] for r in unmatched.collect()] == [3]


def test_refused_batch_loads_nothing(spark):
    rows = [(i, dt.datetime(2025, 10, 1, 0, i), "North", "G", float(i), 1.0, 1.0) for i in range(1, 46)]
    rows[3] = (4, dt.datetime(2025, 10, 1), "North", "G", None, 1.0, 1.0)
    df = spark.createDataFrame(rows, READINGS)
    loaded, log = LD.audit_batches(df, 20, accept=F.col("consumption") != 25.0)
    got = sorted(tuple(r) for r in log.collect())
    assert got == [(1, 19, "SUCCESS"), (2, 0, "FAILED"), (3, 5, "SUCCESS")]
    assert loaded.count() == 24


def test_multi_file_csv_scan_tags_rows_with_their_file(spark, small_dir):
    from meterlake.operators.reports import file_profile
    from meterlake.schemas import REGIONAL_DROPS
    from meterlake.sources.tables import read_table

    drops = read_table(spark, small_dir, "regional_drops").drop("source_file")
    folder = _dir() + "/drops"
    files.write_csv(drops.repartition(3), folder)
    schema = type(REGIONAL_DROPS)([f for f in REGIONAL_DROPS.fields if f.name != "source_file"])
    back = files.read_csv_files(spark, folder, schema)
    assert back.count() == drops.count()
    assert back.select("source_file").distinct().count() == 3
    profile = file_profile(back).collect()
    assert sum(r["rows"] for r in profile) == drops.count()
    assert sum(r["missing_region"] for r in profile) == drops.where("region IS NULL").count()


def test_interrupted_commit_leaves_each_row_once(spark, small_dir, tmp_path):
    loads = read_table(spark, small_dir, "reading_loads")
    whole, broken = str(tmp_path / "whole"), str(tmp_path / "broken")
    versioned.commit_loads(spark, loads, whole)
    shutil.copytree(f"{whole}/data", f"{broken}/data")  # data without its history
    versioned.commit_loads(spark, loads, broken)
    assert versioned.read_as_of(spark, broken).count() == versioned.read_as_of(spark, whole).count() == loads.count()


@pytest.mark.parametrize("days", [-30, 30])
def test_time_dimension_from_a_given_start_reaches_the_last_reading(spark, small_dir, days):
    default = [r.full_datetime for r in star.build_dim_time(spark, small_dir).select("full_datetime").collect()]
    start = min(default) + dt.timedelta(days=days)
    own = [r.full_datetime for r in star.build_dim_time(spark, small_dir, start=start).select("full_datetime").collect()]
    assert min(own) == start and max(own) == max(default)


def test_unreadable_sink_is_not_taken_for_an_empty_one(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("broken")
    schema = read_sink(spark, str(tmp_path / "missing"), "a long").schema
    with pytest.raises(Exception):
        read_sink(spark, str(tmp_path), schema).collect()


def test_alert_jobs_add_to_the_same_table_on_every_run(spark, small_dir, tmp_path):
    from meterlake.plans import alerts

    table, log = f"{tmp_path}/alerts", f"{tmp_path}/log"
    added = [alerts.high_load_alerts(spark, small_dir, table=table).count() for _ in range(2)]
    stored = spark.read.parquet(table)
    assert added[0] == added[1] > 0
    assert stored.count() == sum(added) == stored.select("alert_id").distinct().count()
    found = [alerts.critical_digest(spark, small_dir, log=log).count() for _ in range(2)]
    assert found[0] == found[1] > 0
    assert spark.read.parquet(f"{log}/rows").count() == sum(found)
    assert [r.critical_count for r in spark.read.parquet(f"{log}/counts").collect()] == found


def test_loads_are_appended_once_and_ids_go_on(spark, small_dir, tmp_path):
    from meterlake.plans import loads

    tables, table = tmp_path / "tables", f"{tmp_path}/appended"
    given = read_table(spark, small_dir, "reading_loads")
    middle = given.agg(F.median("load_seq")).first()[0]
    read_table(spark, small_dir, "meter_readings").write.parquet(f"{tables}/meter_readings.parquet")
    given.where(F.col("load_seq") < middle).write.parquet(f"{tables}/reading_loads.parquet")
    first = loads.append_with_defaults(spark, str(tables), table).count()
    # Rows that an interrupted run left behind are not part of the table.
    spark.read.parquet(f"{table}/rows").withColumn("run_id", F.lit("interrupted")).write.mode("append").parquet(f"{table}/rows")
    given.write.mode("overwrite").parquet(f"{tables}/reading_loads.parquet")
    both = [sorted(map(tuple, loads.append_with_defaults(spark, str(tables), table).collect()), key=str) for _ in range(2)]
    top = read_table(spark, small_dir, "meter_readings").agg(F.max("reading_id")).first()[0]
    assert both[0] == both[1] and len(both[0]) > first > 0
    assert sorted(r[0] for r in both[0]) == list(range(top + 1, top + 1 + len(both[0])))


def test_ingested_batches_add_up_over_runs_and_refused_ones_leave_nothing(spark, small_dir, tmp_path):
    from meterlake.plans import loads
    from meterlake.sources.versioned import complete_runs

    table = f"{tmp_path}/ingested"
    first = loads.audited_batch_ingest(spark, small_dir, table=table).collect()
    second = loads.audited_batch_ingest(spark, small_dir, accept=F.col("consumption") < 9999, table=table).collect()
    refused = {r.batch_num for r in second if r.status == "FAILED"}
    assert refused and all(r.status == "SUCCESS" for r in first)
    assert {r.batch_num: r.rows_loaded for r in second} == {r.batch_num: 0 if r.batch_num in refused else r.rows_loaded for r in first}
    stored = complete_runs(spark, table, "rows", "ts timestamp_ntz, region string, consumption double, run_id string")
    totals = spark.read.parquet(f"{table}/runs").agg(F.sum("rows_loaded"), F.sum("failed_batches")).first()
    assert stored.count() == totals[0] == sum(r.rows_loaded for r in first + second) and totals[1] == len(refused)


def test_staged_load_stores_the_counts_of_its_stages(spark, small_dir, tmp_path):
    from meterlake.plans import loads

    table = loads.staged_daily_load(spark, small_dir, str(tmp_path))
    counts = spark.read.parquet(f"{tmp_path}/stage_counts").first()
    assert counts.extracted == read_table(spark, small_dir, "meter_readings").count()
    assert counts.loaded == table.count() and counts.critical == table.where("consumption > 400").count() > 0
