"""Alerts on stream messages that are unusual for their region and hour of day, which fixed limits miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.quality import invalid_category
from meterlake.plans.sqltext import nn
from meterlake.session import cut_lineage, run_folder
from meterlake.sources.tables import readings
from meterlake.streaming.messages import STREAM_INGEST_MESSAGES_SQL, TOPIC, parsed_messages
from meterlake.streaming.sources import file_stream, read_sink, run_available


def hourly_baseline(history: DataFrame) -> DataFrame:
    """Mean and deviation of plausible consumption per region and hour of day; a reading counts once."""
    usable = history.where((F.col("consumption") >= 0) & (F.col("consumption") <= 600) & ~invalid_category(F.col("region")))
    once = usable.select("reading_id", "region", "ts", "consumption").dropDuplicates(["reading_id"])
    varied = F.min("consumption") < F.max("consumption")  # rounding must not give equal values a deviation
    return once.groupBy("region", F.hour("ts").alias("hour")).agg(
        F.avg("consumption").alias("expected_kwh"), F.when(varied, F.stddev_samp("consumption")).alias("deviation"))


def baseline_alerts(stream: DataFrame, baseline: DataFrame, path: str, checkpoint: str, threshold: float = 3.0) -> DataFrame:
    """Append an alert for each message more than ``threshold`` deviations from its ``baseline`` to the table at ``path``.

    The file sink records every finished micro-batch, so alerts stand there once, also after a stop and restart.
    """
    messages = parsed_messages(stream).where("event_ts is not null and consumption is not null and not isnan(consumption)")
    # Four regions of 24 hours each.
    scored = messages.withColumn("hour", F.hour("event_ts")).join(F.broadcast(baseline), ["region", "hour"]).withColumn(
        "zscore", F.try_divide(F.col("consumption") - F.col("expected_kwh"), F.col("deviation")))
    alerts = scored.where(F.abs("zscore") > threshold).select("msg_offset", "event_ts", "region", "consumption", "expected_kwh", "zscore")
    run_available(alerts.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint)
    return read_sink(stream.sparkSession, path, alerts.schema)


def stream_baseline_alerts(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Watch the reading stream for load that is unusual for its region and hour of day."""
    base = run_folder(spark, "baseline_alerts")
    baseline = cut_lineage(hourly_baseline(readings(spark, tables_dir)))
    return baseline_alerts(file_stream(spark, tables_dir, TOPIC), baseline, f"{base}/alerts", f"{base}/_checkpoint", threshold)


STREAM_BASELINE_ALERTS_SQL = f"""
WITH once AS (SELECT DISTINCT reading_id, region, ts, consumption FROM meter_readings
  WHERE {nn('consumption')} BETWEEN 0 AND 600 AND region IN ('North', 'South', 'East', 'West')),
b AS (SELECT region, hour(ts) AS hour, avg(consumption) AS expected_kwh, stddev_samp(consumption) AS deviation
  FROM once GROUP BY ALL HAVING min(consumption) < max(consumption))
SELECT msg_offset, event_ts, m.region, consumption, expected_kwh, (consumption - expected_kwh) / deviation AS zscore
FROM ({STREAM_INGEST_MESSAGES_SQL}) m JOIN b ON m.region = b.region AND hour(event_ts) = b.hour
WHERE {nn('consumption')} IS NOT NULL AND abs(consumption - expected_kwh) / deviation > 3
"""
