"""Report documents, approximate quantiles and the star schema against brute-force versions."""

from __future__ import annotations

import math

import numpy as np


from compare import duck
from meterlake.plans import documents, quality, star
from meterlake.plans.loads import processed_readings
from meterlake.sources.tables import readings


def test_dashboard_document_matches_processed_rows(spark, small_dir):
    doc = documents.dashboard_report(spark, small_dir).first()
    processed = processed_readings(readings(spark, small_dir)).toPandas()
    assert doc["total_records"] == len(processed)
    assert doc["anomalies"] == int((processed["is_anomaly"] == 1).sum())
    assert doc["peak_consumption"] == processed["consumption"].max()
    assert sum(doc["load_distribution"].values()) == len(processed)
    means = processed.groupby("region")["consumption"].mean()
    for region, value in doc["region_stats"]["mean"].items():
        assert math.isclose(value, means[region], abs_tol=0.006)
    assert set(doc["region_stats"]) == {"mean", "max", "min"}


def test_quality_document_counts(spark, small_dir):
    doc = documents.quality_report(spark, small_dir).first()
    names = [v["check_name"] for v in doc["validation"]]
    assert names == ["nulls", "duplicates", "range", "categories", "timestamp_order"]
    assert doc["total_issues"] == sum(v["issue_count"] for v in doc["validation"])
    assert doc["checks_passed"] == sum(v["status"] == "PASS" for v in doc["validation"])
    assert doc["anomaly_summary"]["zscore"] == quality.anomaly_zscore(spark, small_dir).count()
    assert doc["anomaly_summary"]["rolling_spike"] == quality.anomaly_rolling_spike(spark, small_dir).count()


def test_returned_document_is_the_written_one(spark, small_dir, tmp_path):
    doc = documents.written_document(documents.dashboard_document(processed_readings(readings(spark, small_dir))), f"{tmp_path}/doc")
    file = spark.read.schema(doc.schema).json(f"{tmp_path}/doc").first()
    row = doc.first()
    assert abs((row["generated_at"] - file["generated_at"]).total_seconds()) < 0.001
    assert file["region_stats"] == row["region_stats"] and file["total_records"] == row["total_records"]


def _rank_ok(values: np.ndarray, q: float, p: float, slack: float) -> bool:
    n = len(values)
    target = math.ceil(p * n)
    ranks = np.nonzero(np.sort(values) == q)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - target)) <= max(1, slack * n)


def test_approximate_quantiles_are_within_their_rank_bound(spark, mid_dir):
    df = readings(spark, mid_dir).toPandas()
    df = df[df["consumption"].notna()]
    for row in quality.approx_region_quantiles(spark, mid_dir).collect():
        group = df[df["region"].isna()] if row["region"] is None else df[df["region"] == row["region"]]
        vals = group["consumption"].to_numpy()
        assert row["n"] == len(vals)
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(vals, row[col], p, 0.01), (row["region"], col)
    whole = quality.approx_distribution_stats(spark, mid_dir).first()
    vals = df["consumption"].to_numpy()
    for p, col in ((0.5, "median"), (0.95, "p95"), (0.99, "p99")):
        assert _rank_ok(vals, whole[col], p, 0.001), col
    assert whole["n"] == len(vals) and whole["max"] == vals.max()


def test_fact_rows_equal_the_flat_join(spark, small_dir):
    fact = star.build_consumption_fact(spark, small_dir)
    assert fact.select("consumption_id").distinct().count() == fact.count()
    flat = duck(small_dir, star.CONSUMPTION_FACT_ROWS_SQL)
    assert fact.count() == len(flat)
    got = sorted(zip(*[fact.toPandas()[c] for c in ("reading_id", "time_key", "grid_key", "load_factor")]))
    want = sorted(zip(*[flat[c] for c in ("reading_id", "time_key", "grid_key", "load_factor")]))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(math.isclose(a[3], b[3], abs_tol=1e-9) for a, b in zip(got, want))


def test_poll_bundle_parts_are_bounded(spark, small_dir):
    row = documents.dashboard_poll_bundle(spark, small_dir).first()
    assert len(row["latest_readings"]) == 50 and len(row["latest_critical"]) <= 20
    assert len(row["hourly_trend"]) <= 24
    assert row["summary"]["total_records"] == readings(spark, small_dir).count()

