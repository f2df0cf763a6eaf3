"""Data-quality and anomaly jobs over the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.cleaning import is_complete
from meterlake.operators import anomaly as A
from meterlake.operators import quality as Q
from meterlake.operators.cleaning import clean_readings, with_zscore
from meterlake.plans.sqltext import clean_where, complete_where, nn, round_value
from meterlake.schemas import READING_COLUMNS
from meterlake.session import cut_lineage, run_folder
from meterlake.sources.tables import readings

# Columns two readings are compared on to call them duplicates (the id is ignored).
COMPARED = ["ts", "region", "grid_code", "consumption", "voltage", "frequency"]


def check_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column, in table order (NaN counts as missing)."""
    return Q.null_counts(readings(spark, tables_dir), READING_COLUMNS)


CHECK_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE "
    + (f"{nn(c)} IS NULL" if c in ("consumption", "voltage", "frequency") else f"{c} IS NULL")
    + ") AS BIGINT) AS null_count FROM meter_readings"
    for c in READING_COLUMNS
)


def check_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings repeating an earlier reading in every value except the id."""
    return Q.duplicate_count(readings(spark, tables_dir), COMPARED)


CHECK_DUPLICATES_SQL = f"""
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicates FROM (
  SELECT count(*) AS n FROM meter_readings GROUP BY {', '.join(COMPARED)})
"""


def check_range(spark: SparkSession, tables_dir: str, low: float = 0.0, high: float = 600.0) -> DataFrame:
    """Consumption outside [low, high] and the first three violating values by reading id."""
    return Q.range_check(readings(spark, tables_dir), low, high)


CHECK_RANGE_SQL = f"""
WITH bad AS (SELECT reading_id, consumption FROM meter_readings WHERE {nn('consumption')} < 0 OR {nn('consumption')} > 600)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM bad) AS violations,
  coalesce((SELECT list(CAST(round(CAST(CAST(consumption AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) ORDER BY reading_id)
   FROM (SELECT * FROM bad ORDER BY reading_id LIMIT 3)), []) AS samples
"""


def check_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region values outside the four valid regions; null counts as invalid."""
    return Q.category_check(readings(spark, tables_dir))


CHECK_CATEGORIES_SQL = """
SELECT CAST(count(*) FILTER (WHERE region IS NULL OR region NOT IN ('North', 'South', 'East', 'West')) AS BIGINT)
  AS invalid FROM meter_readings
"""


def check_timestamp_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose time is earlier than the reading just before them in id order."""
    return Q.timestamp_order_check(readings(spark, tables_dir))


CHECK_TIMESTAMP_ORDER_SQL = """
SELECT CAST(count(*) FILTER (WHERE ts < prev) AS BIGINT) AS out_of_order FROM (
  SELECT ts, lag(ts) OVER (ORDER BY reading_id) AS prev FROM meter_readings)
"""


def validation_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five standard checks with count and PASS/FAIL status; the totals of the run are written as a report."""
    suite = cut_lineage(Q.validation_suite(readings(spark, tables_dir), COMPARED))
    totals_of(suite).write.parquet(f"{run_folder(spark, 'validation')}/totals")
    return suite


def totals_of(suite: DataFrame) -> DataFrame:
    """Checks passed and total issues of a validation run."""
    return suite.agg(
        F.count_if(F.col("status") == "PASS").cast("int").alias("checks_passed"),
        F.sum("issue_count").cast("bigint").alias("total_issues"),
    )


VALIDATION_SUITE_SQL = f"""
WITH c AS (
  SELECT 'nulls' AS check_name, 1 AS o, (SELECT sum(null_count) FROM ({CHECK_NULLS_SQL})) AS n,
         'null cells over all columns' AS detail
  UNION ALL SELECT 'duplicates', 2, ({CHECK_DUPLICATES_SQL}), 'rows repeating an earlier row apart from its id'
  UNION ALL SELECT 'range', 3, (SELECT count(*) FILTER (WHERE {nn('consumption')} < 0 OR {nn('consumption')} > 600)
                                FROM meter_readings), 'consumption outside [0, 600]'
  UNION ALL SELECT 'categories', 4, ({CHECK_CATEGORIES_SQL}), 'region not one of North, South, East, West'
  UNION ALL SELECT 'timestamp_order', 5, ({CHECK_TIMESTAMP_ORDER_SQL}), 'ts earlier than the previous row by reading_id')
SELECT check_name, CAST(n AS BIGINT) AS issue_count, CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status, detail
FROM c ORDER BY o
"""


def validation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks passed and total issues of the standard validation run."""
    return totals_of(Q.validation_suite(readings(spark, tables_dir), COMPARED))


VALIDATION_TOTALS_SQL = f"""
WITH s AS (
  SELECT ({CHECK_DUPLICATES_SQL}) AS d, (SELECT sum(null_count) FROM ({CHECK_NULLS_SQL})) AS n,
    ({CHECK_TIMESTAMP_ORDER_SQL}) AS t,
    (SELECT count(*) FILTER (WHERE {nn('consumption')} < 0 OR {nn('consumption')} > 600) FROM meter_readings) AS r,
    ({CHECK_CATEGORIES_SQL}) AS c)
SELECT CAST((d = 0)::INT + (n = 0)::INT + (t = 0)::INT + (r = 0)::INT + (c = 0)::INT AS INTEGER) AS checks_passed,
  CAST(d + n + t + r + c AS BIGINT) AS total_issues FROM s
"""


def validation_summary(spark: SparkSession, tables_dir: str, low: float = 50.0, high: float = 600.0) -> DataFrame:
    """Total rows, duplicates, missing cells and readings outside [low, high]."""
    return Q.validation_summary(readings(spark, tables_dir), COMPARED, low, high)


VALIDATION_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows, ({CHECK_DUPLICATES_SQL}) AS duplicates,
  CAST((SELECT sum(null_count) FROM ({CHECK_NULLS_SQL})) AS BIGINT) AS missing_values,
  CAST(count(*) FILTER (WHERE {nn('consumption')} < 50 OR {nn('consumption')} > 600) AS BIGINT) AS out_of_range
FROM meter_readings
"""


def flag_invalid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading failing a standard check, with the reasons, written to a quarantine table."""
    path = run_folder(spark, "quarantine")
    flagged = Q.flag_invalid(readings(spark, tables_dir)).select("reading_id", "ts", "region", "consumption", "reasons")
    flagged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FLAG_INVALID_READINGS_SQL = f"""
SELECT reading_id, ts, region, consumption, reasons FROM (
  SELECT reading_id, ts, region, consumption, list_filter([
    CASE WHEN NOT ({complete_where()}) THEN 'missing' END,
    CASE WHEN {nn('consumption')} < 0 OR {nn('consumption')} > 600 THEN 'out_of_range' END,
    CASE WHEN region IS NULL OR region NOT IN ('North', 'South', 'East', 'West') THEN 'bad_region' END,
    CASE WHEN ts < lag(ts) OVER (ORDER BY reading_id) THEN 'late' END], lambda x: x IS NOT NULL) AS reasons
  FROM meter_readings) WHERE len(reasons) > 0
"""


def complete_readings(df: DataFrame) -> DataFrame:
    """Rows complete in the measured columns; duplicates, zeros and negatives stay."""
    return df.where(is_complete(df))


def anomaly_zscore(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Readings whose absolute z-score of consumption exceeds ``threshold``."""
    df = complete_readings(readings(spark, tables_dir))
    return A.zscore_anomalies(df, threshold).select("reading_id", "ts", "region", "consumption", "zscore")


ANOMALY_ZSCORE_SQL = f"""
WITH c AS (SELECT * FROM meter_readings WHERE {complete_where()}),
s AS (SELECT avg(consumption) AS m, stddev_samp(consumption) AS sd FROM c)
SELECT reading_id, ts, region, consumption, abs(consumption - m) / sd AS zscore FROM c, s
WHERE sd > 0 AND abs(consumption - m) / sd > 3
"""


def anomaly_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside the interquartile fences of consumption; the fences, and the number and percentage of
    readings outside them, are written as a report."""
    df = complete_readings(readings(spark, tables_dir))
    bounds = cut_lineage(A.iqr_bounds(df))
    A.iqr_report(df, bounds=bounds).write.parquet(f"{run_folder(spark, 'anomaly_iqr')}/report")
    return A.iqr_anomalies(df, bounds=bounds).select("reading_id", "ts", "region", "consumption", "lower_bound", "upper_bound")


def anomaly_iqr_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fences, flagged count and flagged percentage of the interquartile check."""
    return A.iqr_report(complete_readings(readings(spark, tables_dir)))


ANOMALY_IQR_SQL = f"""
WITH c AS (SELECT * FROM meter_readings WHERE {complete_where()}),
q AS (SELECT quantile_cont(consumption, 0.25) AS p25, quantile_cont(consumption, 0.75) AS p75 FROM c),
b AS (SELECT p25 - 1.5 * (p75 - p25) AS lo, p75 + 1.5 * (p75 - p25) AS hi FROM q)
SELECT reading_id, ts, region, consumption, lo AS lower_bound, hi AS upper_bound FROM c, b
WHERE consumption < lo OR consumption > hi
"""


ANOMALY_IQR_REPORT_SQL = f"""
WITH c AS (SELECT * FROM meter_readings WHERE {complete_where()}),
q AS (SELECT quantile_cont(consumption, 0.25) AS p25, quantile_cont(consumption, 0.75) AS p75 FROM c),
b AS (SELECT p25 - 1.5 * (p75 - p25) AS lo, p75 + 1.5 * (p75 - p25) AS hi FROM q),
f AS (SELECT CAST(count(*) FILTER (WHERE consumption < lo OR consumption > hi) AS BIGINT) AS flagged,
        count(*) AS rows FROM c, b)
SELECT lo AS lower_bound, hi AS upper_bound, flagged,
  CASE WHEN rows = 0 THEN NULL ELSE {round_value('flagged * 100.0 / rows')} END AS flagged_pct FROM b, f
"""


def anomaly_rolling_spike(spark: SparkSession, tables_dir: str, window: int = 5, factor: float = 2.0) -> DataFrame:
    """Readings above ``factor`` times the mean of the last ``window`` readings in id order."""
    df = complete_readings(readings(spark, tables_dir)).select("reading_id", "ts", "region", "consumption")
    return A.rolling_spikes(df, window, factor).select(
        "reading_id", "ts", "region", "consumption", "rolling_avg", "spike_ratio"
    )


ANOMALY_ROLLING_SPIKE_SQL = f"""
SELECT * FROM (
  SELECT reading_id, ts, region, consumption, ra AS rolling_avg,
    CASE WHEN ra = 0 THEN NULL ELSE consumption / ra END AS spike_ratio FROM (
    SELECT *, avg(consumption) OVER (ORDER BY reading_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ra
    FROM meter_readings WHERE {complete_where()}))
WHERE spike_ratio > 2.0
"""


def anomaly_regional(spark: SparkSession, tables_dir: str, threshold: float = 1.5) -> DataFrame:
    """Each region's mean scored against the global mean and deviation."""
    return A.regional_anomalies(complete_readings(readings(spark, tables_dir)), threshold)


ANOMALY_REGIONAL_SQL = f"""
WITH c AS (SELECT * FROM meter_readings WHERE {complete_where()}),
s AS (SELECT avg(consumption) AS m, stddev_samp(consumption) AS sd FROM c),
r AS (SELECT region, avg(consumption) AS avg_consumption FROM c GROUP BY region)
SELECT region, avg_consumption, CASE WHEN sd = 0 THEN NULL ELSE (avg_consumption - m) / sd END AS z_score,
  CAST(CASE WHEN sd <> 0 AND abs((avg_consumption - m) / sd) > 1.5 THEN 1 ELSE 0 END AS INTEGER) AS is_anomaly
FROM r, s
"""


def anomaly_records(df: DataFrame) -> DataFrame:
    """Cleaned readings with |signed z-score| above 3, as anomaly records."""
    clean = clean_readings(df)
    scored = with_zscore(clean, "zscore")
    return scored.where(F.abs("zscore") > 3).select("ts", "region", "consumption", "zscore")


def critical_rows(df: DataFrame, threshold: float = 400.0) -> DataFrame:
    """Critical rows (above ``threshold``) of the validated load (complete, non-negative)."""
    valid = clean_readings(df, keep_zero=True)
    return valid.where(F.col("consumption") > threshold).select("ts", "region", "consumption")


def approx_region_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of consumption per region, in bounded memory per group.

    ``percentile_approx`` keeps a fixed-size sketch per group (rank error at most n / accuracy),
    merged map-side, so a region holding a third of all rows costs no more memory than any other.
    """
    x = F.nanvl(F.col("consumption"), F.lit(None).cast("double"))
    df = readings(spark, tables_dir).withColumn("_x", x).where(F.col("_x").isNotNull())
    q = F.percentile_approx("_x", [0.25, 0.5, 0.75], accuracy)
    return df.groupBy("region").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "region", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def approx_distribution_stats(spark: SparkSession, tables_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Exact count, mean and extremes with approximate median and tail percentiles."""
    x = F.nanvl(F.col("consumption"), F.lit(None).cast("double"))
    df = readings(spark, tables_dir).withColumn("_x", x).where(F.col("_x").isNotNull())
    q = F.percentile_approx("_x", [0.5, 0.95, 0.99], accuracy)
    return df.agg(
        F.count(F.lit(1)).alias("n"), F.avg("_x").alias("mean"), F.min("_x").alias("min"), F.max("_x").alias("max"),
        q.alias("_q"),
    ).select("n", "mean", "min", "max", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p95"),
             F.col("_q")[2].alias("p99"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of reading time: readings, those earlier than the previous reading in export order,
    and the largest such lag in seconds."""
    df = readings(spark, tables_dir).select("reading_id", "ts")
    prev = Q.with_previous(df, "ts", "reading_id", "_prev")
    lag = F.when(F.col("ts") < F.col("_prev"),
                 F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("_prev")) / 1_000_000)
    return prev.groupBy(F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(lag).alias("late_readings"),
        F.max(lag).alias("max_lag_seconds"),
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(ts AS DATE) AS date, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE ts < prev) AS BIGINT) AS late_readings,
  max(CASE WHEN ts < prev THEN epoch_us(prev) - epoch_us(ts) END) / 1000000.0 AS max_lag_seconds
FROM (SELECT ts, lag(ts) OVER (ORDER BY reading_id) AS prev FROM meter_readings) GROUP BY 1
"""
