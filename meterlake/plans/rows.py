"""Row-level jobs: cleaning, imputation, normalisation, calendar parts, labels and load bands.

Every job here is a single scan with projections and filters (plus, where a global statistic is
needed, one small aggregate run as a scalar subquery), so it runs at the speed of the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions import levels as L
from meterlake.functions import time as TM
from meterlake.operators import cleaning as C
from meterlake.plans.sqltext import clean_where, level_default, level_left_closed, nn
from meterlake.session import run_folder
from meterlake.sources.tables import read_table, readings

_SIX = ["reading_id", "ts", "region", "consumption", "voltage", "frequency"]


def clean_readings(spark: SparkSession, tables_dir: str, keep_zero: bool = False) -> DataFrame:
    """Complete readings with positive consumption (non-negative with ``keep_zero``).

    A report of null cells per column and of negative readings is written with each run.
    """
    cleaning_report(spark, tables_dir).write.parquet(f"{run_folder(spark, 'clean_readings')}/report")
    return C.clean_readings(readings(spark, tables_dir), keep_zero).select(*_SIX)


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null cells per column and negative readings of the input, as one row."""
    return C.cleaning_counts(readings(spark, tables_dir))


CLEAN_READINGS_SQL = f"SELECT {', '.join(_SIX)} FROM meter_readings WHERE {clean_where()}"


def drop_incomplete(spark: SparkSession, tables_dir: str, subset: list[str] | None = None) -> DataFrame:
    """Readings with no missing value in ``subset`` (default: the measured columns)."""
    return C.drop_incomplete(readings(spark, tables_dir), subset)


DROP_INCOMPLETE_SQL = f"""
SELECT * FROM meter_readings WHERE ts IS NOT NULL AND region IS NOT NULL AND {nn('consumption')} IS NOT NULL
  AND {nn('voltage')} IS NOT NULL AND {nn('frequency')} IS NOT NULL
"""


def impute_region_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing consumption filled with the exact median of the same region text."""
    df = readings(spark, tables_dir).select(*_SIX)
    return C.impute_group_median(df, "consumption", "region")


IMPUTE_REGION_MEDIAN_SQL = f"""
WITH m AS (SELECT region, median({nn('consumption')}) AS med FROM meter_readings WHERE region IS NOT NULL GROUP BY region)
SELECT reading_id, ts, r.region,
  CASE WHEN {nn('consumption')} IS NULL THEN m.med ELSE consumption END AS consumption, voltage, frequency,
  CAST(CASE WHEN {nn('consumption')} IS NULL AND m.med IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS filled
FROM meter_readings r LEFT JOIN m ON r.region = m.region
"""


def impute_global_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null voltage filled with the exact median of all voltages."""
    df = readings(spark, tables_dir).select(*_SIX)
    return C.impute_global_median(df, "voltage")


IMPUTE_GLOBAL_MEDIAN_SQL = f"""
SELECT reading_id, ts, region, consumption,
  coalesce(voltage, (SELECT median({nn('voltage')}) FROM meter_readings)) AS voltage, frequency
FROM meter_readings
"""


def downcast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures as 32-bit floats and hour as a byte."""
    df = readings(spark, tables_dir)
    out = C.downcast_measures(df, ["consumption", "voltage", "frequency"])
    return out.select("reading_id", "region", "consumption", "voltage", "frequency", "hour")


DOWNCAST_MEASURES_SQL = """
SELECT reading_id, region, CAST(consumption AS FLOAT) AS consumption, CAST(voltage AS FLOAT) AS voltage,
  CAST(frequency AS FLOAT) AS frequency, CAST(hour(ts) AS TINYINT) AS hour FROM meter_readings
"""


def normalize_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max normalised consumption over the cleaned readings."""
    clean = C.clean_readings(readings(spark, tables_dir)).select("reading_id", "consumption")
    return C.normalize_minmax(clean)


NORMALIZE_MINMAX_SQL = f"""
WITH c AS (SELECT reading_id, consumption FROM meter_readings WHERE {clean_where()}),
s AS (SELECT min(consumption) AS lo, max(consumption) AS hi FROM c)
SELECT reading_id, consumption,
  CASE WHEN hi = lo THEN 0.0 ELSE (consumption - lo) / (hi - lo) END AS consumption_normalized FROM c, s
"""


def normalize_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed z-score of consumption (sample deviation) over the cleaned readings."""
    clean = C.clean_readings(readings(spark, tables_dir)).select("reading_id", "consumption")
    return C.normalize_zscore(clean)


NORMALIZE_ZSCORE_SQL = f"""
WITH c AS (SELECT reading_id, consumption FROM meter_readings WHERE {clean_where()}),
s AS (SELECT avg(consumption) AS m, stddev_samp(consumption) AS sd FROM c)
SELECT reading_id, consumption,
  CASE WHEN sd = 0 THEN 0.0 ELSE (consumption - m) / sd END AS consumption_zscore FROM c, s
"""


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, day of month, month, year, date, weekday name and weekend flag of each reading."""
    df = readings(spark, tables_dir)
    return df.select("reading_id", *[c.alias(n) for n, c in TM.calendar_columns("ts").items()])


CALENDAR_PARTS_SQL = """
SELECT reading_id, CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day_of_month,
  CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year, CAST(ts AS DATE) AS date,
  dayname(ts) AS weekday, CAST(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM meter_readings
"""


def peak_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak flag and label of each reading (hours 8 to 20 inclusive)."""
    df = readings(spark, tables_dir)
    flag = L.is_peak("ts")
    return df.select("reading_id", F.hour("ts").alias("hour"), flag.alias("is_peak"),
                     L.period_label(flag).alias("period"))


PEAK_PERIOD_SQL = """
SELECT reading_id, CAST(hour(ts) AS INTEGER) AS hour,
  CAST(CASE WHEN hour(ts) BETWEEN 8 AND 20 THEN 1 ELSE 0 END AS INTEGER) AS is_peak,
  CASE WHEN hour(ts) BETWEEN 8 AND 20 THEN 'Peak' ELSE 'Off-Peak' END AS period
FROM meter_readings
"""


def load_level_default(spark: SparkSession, tables_dir: str,
                       edges: tuple[float, ...] = L.DEFAULT_EDGES) -> DataFrame:
    """Default right-closed load level of each reading."""
    df = readings(spark, tables_dir)
    return df.select("reading_id", "consumption", L.load_level("consumption", edges).alias("load_level"))


LOAD_LEVEL_DEFAULT_SQL = f"SELECT reading_id, consumption, {level_default()} AS load_level FROM meter_readings"


def load_level_left_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left-closed load level of each reading, as the warehouse queries band it."""
    df = readings(spark, tables_dir)
    return df.select("reading_id", "consumption", L.load_level_left_closed("consumption").alias("load_level"))


LOAD_LEVEL_LEFT_CLOSED_SQL = f"SELECT reading_id, consumption, {level_left_closed()} AS load_level FROM meter_readings"


def time_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month key, clock, hour label and whole-second text of each reading's time."""
    df = readings(spark, tables_dir)
    return df.select(
        "reading_id",
        TM.month_key("ts").alias("month_key"),
        TM.clock_label("ts").alias("clock"),
        TM.hour_label("ts").alias("hour_label"),
        TM.second_text("ts").alias("second_text"),
    )


TIME_LABELS_SQL = """
SELECT reading_id, strftime(ts, '%Y-%m') AS month_key, strftime(ts, '%H:%M') AS clock,
  CAST(hour(ts) AS VARCHAR) || ':00' AS hour_label, strftime(ts, '%Y-%m-%d %H:%M:%S') AS second_text
FROM meter_readings
"""


def parse_message_time(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Message time text parsed to a timestamp (null when not accepted, or a failure when strict)."""
    df = read_table(spark, tables_dir, "stream_messages")
    parsed = TM.strict_message_time("msg_time") if strict else TM.parse_message_time("msg_time")
    return df.select("msg_offset", "msg_time", parsed.alias("event_ts")).withColumn(
        "event_text", TM.micros_text("event_ts")
    )


PARSE_MESSAGE_TIME_SQL = r"""
SELECT msg_offset, msg_time, event_ts, strftime(event_ts, '%Y-%m-%d %H:%M:%S.%f') AS event_text FROM (
  SELECT msg_offset, msg_time,
    CASE WHEN regexp_full_match(msg_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN try_strptime(replace(msg_time, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS event_ts
  FROM stream_messages)
"""


def text_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, day, month and date text cut out of the raw message time by position."""
    df = read_table(spark, tables_dir, "stream_messages")
    return df.select(
        "msg_offset",
        TM.text_piece_int("msg_time", 12, 2).alias("hour"),
        TM.text_piece_int("msg_time", 9, 2).alias("day"),
        TM.text_piece_int("msg_time", 6, 2).alias("month"),
        F.substring("msg_time", 1, 10).alias("date_text"),
    )


TEXT_TIME_PARTS_SQL = r"""
SELECT msg_offset,
  CASE WHEN regexp_full_match(substr(msg_time, 12, 2), '[0-9]+') THEN CAST(substr(msg_time, 12, 2) AS INTEGER) END AS hour,
  CASE WHEN regexp_full_match(substr(msg_time, 9, 2), '[0-9]+') THEN CAST(substr(msg_time, 9, 2) AS INTEGER) END AS day,
  CASE WHEN regexp_full_match(substr(msg_time, 6, 2), '[0-9]+') THEN CAST(substr(msg_time, 6, 2) AS INTEGER) END AS month,
  substr(msg_time, 1, 10) AS date_text
FROM stream_messages
"""


def union_reading_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the export and of the regional file drops in one table, duplicates kept."""
    export = readings(spark, tables_dir).select("ts", "region", "consumption", "voltage",
                                                F.lit("export").alias("source"))
    drops = read_table(spark, tables_dir, "regional_drops").select(
        "ts", "region", "consumption", "voltage", F.col("source_file").alias("source")
    )
    return export.unionByName(drops)


UNION_READING_SOURCES_SQL = """
SELECT ts, region, consumption, voltage, 'export' AS source FROM meter_readings
UNION ALL SELECT ts, region, consumption, voltage, source_file AS source FROM regional_drops
"""


def file_drop_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and missing cells of each delivered regional file."""
    from meterlake.operators.reports import file_profile

    return file_profile(read_table(spark, tables_dir, "regional_drops"))


FILE_DROP_PROFILE_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, 4 AS columns,
  CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS missing_region,
  CAST(count(*) FILTER (WHERE {nn('consumption')} IS NULL) AS BIGINT) AS missing_consumption,
  CAST(count(*) FILTER (WHERE {nn('voltage')} IS NULL) AS BIGINT) AS missing_voltage,
  CAST(count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE {nn('consumption')} IS NULL)
       + count(*) FILTER (WHERE {nn('voltage')} IS NULL) AS BIGINT) AS missing_total
FROM regional_drops GROUP BY source_file
"""



CLEANING_REPORT_SQL = f"""
SELECT {', '.join(f"CAST(count(*) FILTER (WHERE {nn(c) if c in ('consumption', 'voltage', 'frequency') else c} IS NULL) AS BIGINT) AS null_{c}" for c in ['reading_id', 'ts', 'region', 'grid_code', 'consumption', 'voltage', 'frequency'])},
  CAST(count(*) FILTER (WHERE consumption < 0) AS BIGINT) AS negative_rows, CAST(count(*) AS BIGINT) AS input_rows
FROM meter_readings
"""
