"""One-row report documents: the dashboard summary, the data-quality report and a dashboard poll.

Each document is assembled from small aggregates (one row per region, level, check or hour);
no reading-level row is collected into a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.cleaning import is_complete
from meterlake.functions.numeric import exact_avg
from meterlake.operators import quality as Q
from meterlake.operators import reports as R
from meterlake.operators import topk
from meterlake.operators.anomaly import iqr_anomalies, rolling_spikes, zscore_anomalies
from meterlake.plans.loads import processed_readings
from meterlake.plans.quality import COMPARED
from meterlake.session import cut_lineage, run_folder
from meterlake.sources import files
from meterlake.sources.tables import readings


def _entries(df: DataFrame, key: str, value: str) -> F.Column:
    """A map from ``key`` to ``value`` built from a small aggregate, as a scalar subquery."""
    return df.select(F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(key), F.col(value)))))).scalar()


def written_document(doc: DataFrame, path: str) -> DataFrame:
    """Compute the one-row ``doc`` once, write it to ``path`` as JSON and return that same row."""
    doc = cut_lineage(doc)
    files.write_json_document(doc, path)
    return doc


def dashboard_document(processed: DataFrame) -> DataFrame:
    """Headline figures, per-region statistics and the load distribution as one row."""
    per_region = processed.groupBy("region").agg(
        exact_avg("consumption").alias("mean"),
        F.round(F.max("consumption"), 2).alias("max"),
        F.round(F.min("consumption"), 2).alias("min"),
    )
    # A scalar subquery runs once per reference, so the regions are attached once and read from there.
    regions = per_region.select(F.sort_array(F.collect_list(F.struct("region", "mean", "max", "min")))).scalar()
    names = ["mean", "max", "min"]
    stats = F.map_from_arrays(
        F.array(*map(F.lit, names)),
        F.array(*[F.map_from_arrays(F.col("_regions.region"), F.col(f"_regions.{n}")) for n in names]),
    )
    levels = R.load_level_counts(processed)
    head = processed.agg(
        F.count(F.lit(1)).alias("total_records"),
        exact_avg("consumption").alias("avg_consumption"),
        F.max("consumption").alias("peak_consumption"),
        F.count_if(F.col("is_anomaly") == 1).alias("anomalies"),
    )
    return head.withColumn("_regions", regions).select(
        "total_records", "avg_consumption", "peak_consumption", "anomalies",
        stats.alias("region_stats"), _entries(levels, "load_level", "count").alias("load_distribution"),
        F.localtimestamp().alias("generated_at"),
    )


def dashboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard summary over the processed readings, also written as a JSON document."""
    return written_document(dashboard_document(processed_readings(readings(spark, tables_dir))), run_folder(spark, "dashboard"))


def quality_document(df: DataFrame) -> DataFrame:
    """Validation results plus anomaly counts as one nested row.

    Checks in id order and the detectors read a narrow copy, which is stored once.
    """
    narrow = cut_lineage(df.select("reading_id", "ts", "consumption", is_complete(df).alias("complete")))
    suite = Q.validation_suite(df, COMPARED, ordered=narrow)
    complete = narrow.where("complete")
    counts = F.struct(
        zscore_anomalies(complete).select(F.count(F.lit(1))).scalar().alias("zscore"),
        iqr_anomalies(complete).select(F.count(F.lit(1))).scalar().alias("iqr"),
        rolling_spikes(complete.select("reading_id", "consumption")).select(F.count(F.lit(1))).scalar().alias(
            "rolling_spike"),
    )
    order = F.array(*[F.lit(n) for n in ["nulls", "duplicates", "range", "categories", "timestamp_order"]])
    checks = suite.agg(
        F.collect_list(F.struct("check_name", "issue_count", "status")).alias("_v"),
        F.count_if(F.col("status") == "PASS").cast("int").alias("checks_passed"),
        F.sum("issue_count").cast("bigint").alias("total_issues"),
    )
    ordered = F.array_sort(
        "_v", lambda a, b: (F.array_position(order, a["check_name"]) - F.array_position(order, b["check_name"])).cast("int")
    )
    return checks.select(
        F.localtimestamp().alias("generated_at"),
        narrow.select(F.count(F.lit(1))).scalar().alias("total_records"),
        ordered.alias("validation"),
        "checks_passed",
        "total_issues",
        counts.alias("anomaly_summary"),
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data-quality report, also written as a JSON document."""
    return written_document(quality_document(readings(spark, tables_dir)), run_folder(spark, "quality_report"))


def _rows(df: DataFrame) -> F.Column:
    return df.select(F.collect_list(F.struct(*df.columns))).scalar()


def dashboard_poll_bundle(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    """One dashboard poll: latest readings, region means, headline summary, latest critical, hourly trend.

    Every part is a bounded result (top-k lists or one row per region or hour), so the bundle is
    one small row however large the table.
    """
    df = readings(spark, tables_dir)
    cols = ["reading_id", "ts", "region", "consumption", "voltage", "frequency"]
    latest = topk.latest_readings(df.select(*cols), 50, region)
    critical = topk.latest_critical(df.select("reading_id", "ts", "region", "consumption"), 20)
    summary = R.global_summary(df)
    return spark.range(1).select(
        _rows(latest).alias("latest_readings"),
        _rows(R.region_average(df).orderBy(F.col("region").asc_nulls_first())).alias("region_average"),
        summary.select(F.struct(*summary.columns)).scalar().alias("summary"),
        _rows(critical).alias("latest_critical"),
        _rows(R.hourly_trend(df).orderBy("hour")).alias("hourly_trend"),
        F.localtimestamp().alias("polled_at"),
    )
