"""Alert jobs: anomaly records, high-load alerts and the critical digest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.loads import high_load_alerts as high_load_rows
from meterlake.plans.quality import anomaly_records, critical_rows
from meterlake.plans.sqltext import clean_where, nn
from meterlake.session import run_folder, table_folder
from meterlake.sources.tables import readings


ANOMALY_ALERTS_SQL = f"""
WITH c AS (SELECT * FROM meter_readings WHERE {clean_where()}),
s AS (SELECT avg(consumption) AS m, stddev_samp(consumption) AS sd FROM c)
SELECT ts, region, consumption, CASE WHEN sd = 0 THEN 0.0 ELSE (consumption - m) / sd END AS zscore FROM c, s
WHERE abs(CASE WHEN sd = 0 THEN 0.0 ELSE (consumption - m) / sd END) > 3
"""


def anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the anomaly table with cleaned readings whose |z-score| exceeds 3."""
    path = run_folder(spark, "anomalies")
    anomaly_records(readings(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def append_alerts(spark: SparkSession, alerts: DataFrame, table: str) -> DataFrame:
    """Append alert rows with new unique ids, the creation time and this run's id; returns this run's rows."""
    run_id = uuid.uuid4().hex
    stamped = alerts.withColumns(
        {"alert_id": F.expr("uuid()"), "created_at": F.localtimestamp(), "run_id": F.lit(run_id)}
    )
    stamped.write.mode("append").parquet(table)
    return spark.read.parquet(table).where(F.col("run_id") == run_id)


def high_load_alerts(spark: SparkSession, tables_dir: str, threshold: float = 480.0, table: str | None = None) -> DataFrame:
    """Append one HIGH_LOAD alert per distinct region with a reading above ``threshold`` to the alert table.

    ``table`` defaults to the lasting alert table of the shared folder. Returns the rows that this run added.
    """
    alerts = high_load_rows(readings(spark, tables_dir), threshold)
    added = append_alerts(spark, alerts, table or table_folder(spark, "alerts"))
    return added.select("region", "alert_type", "alert_msg")


def append_critical_digest(spark: SparkSession, critical: DataFrame, log: str) -> DataFrame:
    """Append critical rows and one count entry to the alert log, nothing when there are none; returns the rows."""
    rows = critical.select("ts", "region", "consumption")
    n = rows.count()
    if not n:
        return rows.limit(0)
    run_id = uuid.uuid4().hex
    rows.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{log}/rows")
    spark.range(1).select(F.lit(n).alias("critical_count"), F.localtimestamp().alias("logged_at"),
                          F.lit(run_id).alias("run_id")).write.mode("append").parquet(f"{log}/counts")
    return spark.read.parquet(f"{log}/rows").where(F.col("run_id") == run_id).drop("run_id")


def critical_digest(spark: SparkSession, tables_dir: str, threshold: float = 400.0, log: str | None = None) -> DataFrame:
    """Critical readings of the validated load, appended with their count to the alert log.

    ``log`` defaults to the lasting log of the shared folder. Returns the rows that this run added.
    """
    rows = critical_rows(readings(spark, tables_dir), threshold)
    return append_critical_digest(spark, rows, log or table_folder(spark, "alert_log"))


CRITICAL_DIGEST_SQL = f"SELECT ts, region, consumption FROM meter_readings WHERE {clean_where(True)} AND consumption > 400"


HIGH_LOAD_ALERTS_SQL = f"""
SELECT DISTINCT region, 'HIGH_LOAD' AS alert_type, 'Critical consumption detected in ' || region || ' region' AS alert_msg
FROM meter_readings WHERE {nn('consumption')} > 480
"""
