"""Report jobs over the readings table: what the report API, dashboard and SQL reports serve.

Each job reads ``meter_readings`` from ``tables_dir`` and returns a DataFrame. Beside each job a
DuckDB statement over the same table states what it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numeric import exact_avg, exact_sum, nan_to_null
from meterlake.operators import reports as R
from meterlake.operators import topk, windows
from meterlake.operators.cleaning import clean_readings
from meterlake.plans.sqltext import (
    clean_where,
    exact_mean,
    exact_total,
    level_default,
    nn,
    peak,
    round_value,
    window_mean,
    window_total,
)
from meterlake.sources.tables import read_table, readings

_X = nn("consumption")


def global_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures: row count and rounded mean, max and min consumption."""
    return R.global_summary(readings(spark, tables_dir))


GLOBAL_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_records, {exact_mean('consumption')} AS avg_consumption,
       {round_value(f'max({_X})')} AS max_consumption, {round_value(f'min({_X})')} AS min_consumption
FROM meter_readings
"""


def region_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean consumption and row count per exact region text (null region kept)."""
    return R.region_average(readings(spark, tables_dir))


REGION_AVERAGE_SQL = f"""
SELECT region, {exact_mean('consumption')} AS avg_usage, CAST(count(*) AS BIGINT) AS total
FROM meter_readings GROUP BY region
"""


def region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null region: rounded mean, max, min and the count of non-null consumption."""
    return R.region_summary(readings(spark, tables_dir))


REGION_SUMMARY_SQL = f"""
SELECT region, {exact_mean('consumption')} AS avg_consumption, {round_value(f'max({_X})')} AS max_consumption,
       {round_value(f'min({_X})')} AS min_consumption, CAST(count({_X}) AS BIGINT) AS total_records
FROM meter_readings WHERE region IS NOT NULL GROUP BY region
"""


def regions_above_threshold(spark: SparkSession, tables_dir: str, threshold: float = 300.0) -> DataFrame:
    """Regions whose rounded mean consumption is strictly above ``threshold``."""
    return R.regions_above_threshold(readings(spark, tables_dir), threshold)


REGIONS_ABOVE_THRESHOLD_SQL = f"""
SELECT * FROM (SELECT region, {exact_mean('consumption')} AS avg_cons FROM meter_readings GROUP BY region)
WHERE avg_cons > 300
"""


def hourly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean consumption per hour of day across all dates."""
    return R.hourly_trend(readings(spark, tables_dir))


HOURLY_TREND_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, {exact_mean('consumption')} AS avg_consumption
FROM meter_readings GROUP BY 1
"""


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded total and mean consumption per calendar date."""
    return R.daily_trend(readings(spark, tables_dir))


DAILY_TREND_SQL = f"""
SELECT CAST(ts AS DATE) AS date, {exact_total('consumption')} AS total_consumption,
       {exact_mean('consumption')} AS avg_consumption
FROM meter_readings GROUP BY 1
"""


def monthly_region_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, rounded mean, peak and total consumption per region and 'yyyy-MM' month."""
    return R.monthly_region_report(readings(spark, tables_dir))


MONTHLY_REGION_REPORT_SQL = f"""
SELECT region, strftime(ts, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS records,
       {exact_mean('consumption')} AS avg_consumption, {round_value(f'max({_X})')} AS peak_consumption,
       {exact_total('consumption')} AS total_consumption
FROM meter_readings GROUP BY region, month ORDER BY month, region NULLS FIRST
"""


def monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-month sums, means and peaks with region subtotals (level 1) and a grand total (level 2)."""
    return R.monthly_rollup(readings(spark, tables_dir))


MONTHLY_ROLLUP_SQL = f"""
SELECT region, month, CAST(GROUPING(region) + GROUPING(month) AS INTEGER) AS level,
       {exact_total('consumption')} AS total_kwh, {exact_mean('consumption')} AS avg_kwh,
       {round_value(f'max({_X})')} AS peak_kwh
FROM (SELECT region, strftime(ts, '%Y-%m') AS month, consumption FROM meter_readings)
GROUP BY ROLLUP (region, month)
"""


def peak_offpeak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean consumption and row count for peak (hours 8-20) and off-peak hours."""
    return R.peak_offpeak(readings(spark, tables_dir))


PEAK_OFFPEAK_SQL = f"""
SELECT {peak()} AS is_peak, {exact_mean('consumption')} AS avg_kwh, CAST(count(*) AS BIGINT) AS records
FROM meter_readings GROUP BY 1
"""


def load_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned readings per default load level; all four levels listed."""
    return R.load_distribution(clean_readings(readings(spark, tables_dir)))


LOAD_DISTRIBUTION_SQL = f"""
WITH levels(load_level) AS (VALUES ('Low'), ('Normal'), ('High'), ('Critical')),
counts AS (SELECT {level_default()} AS load_level, count(*) AS n FROM meter_readings WHERE {clean_where()} GROUP BY 1)
SELECT l.load_level, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM levels l LEFT JOIN counts c USING (load_level)
"""


def critical_by_region(spark: SparkSession, tables_dir: str, threshold: float = 400.0) -> DataFrame:
    """Critical readings (above ``threshold``) per region; regions with none are absent."""
    return R.critical_by_region(readings(spark, tables_dir), threshold)


CRITICAL_BY_REGION_SQL = f"""
SELECT region, CAST(count(*) AS BIGINT) AS critical_count FROM meter_readings WHERE {_X} > 400 GROUP BY region
"""


def describe_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of each measure."""
    return R.describe_measures(readings(spark, tables_dir), ["consumption", "voltage", "frequency"])


def _describe_sql(m: str) -> str:
    x = nn(m)
    return (
        f"SELECT '{m}' AS measure, CAST(count({x}) AS BIGINT) AS count, {exact_mean(m)} AS mean, "
        f"{round_value(f'stddev_samp({x})')} AS std, {round_value(f'min({x})')} AS min, "
        f"{round_value(f'quantile_cont({x}, 0.25)')} AS p25, {round_value(f'quantile_cont({x}, 0.5)')} AS p50, "
        f"{round_value(f'quantile_cont({x}, 0.75)')} AS p75, {round_value(f'max({x})')} AS max FROM meter_readings"
    )


DESCRIBE_MEASURES_SQL = " UNION ALL ".join(_describe_sql(m) for m in ["consumption", "voltage", "frequency"])


def distribution_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, population deviation, extremes, median and tail percentiles of consumption."""
    return R.distribution_stats(readings(spark, tables_dir))


DISTRIBUTION_STATS_SQL = f"""
SELECT avg({_X}) AS mean, stddev_pop({_X}) AS std_pop, min({_X}) AS min, max({_X}) AS max,
       quantile_cont({_X}, 0.5) AS median, quantile_cont({_X}, 0.95) AS p95, quantile_cont({_X}, 0.99) AS p99
FROM meter_readings
"""


def regions_covered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct regions of the cleaned readings in order of first appearance, comma-joined."""
    return R.regions_covered(clean_readings(readings(spark, tables_dir)))


REGIONS_COVERED_SQL = f"""
SELECT string_agg(region, ', ' ORDER BY first_id) AS regions, CAST(count(*) AS INTEGER) AS region_count
FROM (SELECT region, min(reading_id) AS first_id FROM meter_readings WHERE {clean_where()} GROUP BY region)
"""


def region_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's rounded mean as a percentage of the sum of all region means (1 decimal)."""
    return R.region_share(R.region_average(readings(spark, tables_dir)))


REGION_SHARE_SQL = f"""
WITH a AS ({REGION_AVERAGE_SQL}), t AS (SELECT sum(coalesce(avg_usage, 0.0)) AS s FROM a)
SELECT region AS name, avg_usage AS value,
       CASE WHEN t.s = 0 THEN NULL WHEN avg_usage IS NULL THEN 0.0
            ELSE {round_value('avg_usage / t.s * 100', 1)} END AS percent
FROM a, t
"""


def top_hours(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` hours of day with the highest rounded mean consumption."""
    return R.top_hours(readings(spark, tables_dir), n)


TOP_HOURS_SQL = f"""
SELECT hour, avg_consumption AS avg_kwh FROM ({HOURLY_TREND_SQL}) WHERE avg_consumption IS NOT NULL
ORDER BY avg_kwh DESC, hour LIMIT 5
"""


def running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative consumption per region in time order; equal timestamps share one total."""
    df = readings(spark, tables_dir).select("reading_id", "ts", "region", "consumption")
    return windows.running_total(df)


RUNNING_TOTAL_SQL = f"""
SELECT reading_id, ts, region, consumption, {window_total('consumption', 'w')} AS running_total
FROM meter_readings
WINDOW w AS (PARTITION BY region ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, rounded mean of each reading and up to four before it in (ts, id) order."""
    df = readings(spark, tables_dir).select("reading_id", "ts", "region", "consumption")
    return windows.moving_average(df)


MOVING_AVERAGE_SQL = f"""
SELECT reading_id, ts, region, consumption, {window_mean('consumption', 'w')} AS moving_avg_5
FROM meter_readings
WINDOW w AS (PARTITION BY region ORDER BY ts, reading_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def consumption_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each reading's consumption within its region, highest first, gaps after ties."""
    df = readings(spark, tables_dir).select("reading_id", "ts", "region", "consumption")
    return windows.consumption_rank(df)


CONSUMPTION_RANK_SQL = f"""
SELECT reading_id, ts, region, consumption,
  CAST(rank() OVER (PARTITION BY region ORDER BY {_X} DESC NULLS LAST) AS INTEGER) AS consumption_rank
FROM meter_readings
"""


def top_peaks_per_region(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Readings ranked at most ``k`` by consumption within their region, ties included."""
    df = readings(spark, tables_dir).select("ts", "region", "consumption")
    return windows.top_per_group(df, k).select("ts", "region", "consumption", F.col("rnk").cast("int"))


TOP_PEAKS_PER_REGION_SQL = f"""
SELECT ts, region, consumption, rnk FROM (
  SELECT ts, region, consumption, CAST(rank() OVER (PARTITION BY region ORDER BY consumption DESC) AS INTEGER) AS rnk
  FROM meter_readings WHERE {_X} IS NOT NULL) WHERE rnk <= 3
"""


_READING_COLS = ["reading_id", "ts", "region", "consumption", "voltage", "frequency"]


def latest_readings(spark: SparkSession, tables_dir: str, n: int = 50, region: str | None = None) -> DataFrame:
    """The ``n`` newest readings, optionally of one region."""
    return topk.latest_readings(readings(spark, tables_dir).select(*_READING_COLS), n, region)


LATEST_READINGS_SQL = """
SELECT reading_id, ts, region, consumption, voltage, frequency FROM meter_readings
ORDER BY ts DESC, reading_id LIMIT 50
"""


def top_consumption(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` highest readings."""
    df = readings(spark, tables_dir).select("reading_id", "ts", "region", "consumption")
    return topk.top_values(df, n)


TOP_CONSUMPTION_SQL = f"""
SELECT reading_id, ts, region, consumption FROM meter_readings WHERE {_X} IS NOT NULL
ORDER BY consumption DESC, reading_id LIMIT 5
"""


def latest_critical(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` newest readings above 400, labelled Critical."""
    df = readings(spark, tables_dir).select("reading_id", "ts", "region", "consumption")
    return topk.latest_critical(df, n)


LATEST_CRITICAL_SQL = f"""
SELECT reading_id, ts, region, consumption, 'Critical' AS load_level FROM meter_readings WHERE {_X} > 400
ORDER BY ts DESC, reading_id LIMIT 20
"""


def load_level_report(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """The ``n`` newest readings with hour, period and the report's load-level bands."""
    return topk.load_level_report(readings(spark, tables_dir), n)


LOAD_LEVEL_REPORT_SQL = f"""
SELECT ts, region, consumption, CAST(hour(ts) AS INTEGER) AS hour_of_day,
  CASE WHEN hour(ts) BETWEEN 8 AND 20 THEN 'Peak' ELSE 'Off-Peak' END AS period,
  CASE WHEN consumption IS NULL OR isnan(consumption) THEN NULL WHEN consumption > 400 THEN 'Critical'
       WHEN consumption >= 300 THEN 'High' WHEN consumption >= 200 THEN 'Normal' ELSE 'Low' END AS load_level
FROM meter_readings ORDER BY ts DESC, reading_id LIMIT 30
"""


def filter_readings(spark: SparkSession, tables_dir: str, threshold: float = 300.0,
                    region: str | None = None) -> DataFrame:
    """Readings strictly above ``threshold``, optionally within one exact region."""
    return topk.above_threshold(readings(spark, tables_dir).select(*_READING_COLS), threshold, region)


FILTER_READINGS_SQL = f"""
SELECT reading_id, ts, region, consumption, voltage, frequency FROM meter_readings WHERE {_X} > 300
"""


def above_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings strictly above the overall mean consumption, highest first."""
    df = readings(spark, tables_dir).select("reading_id", "ts", "region", "consumption")
    return topk.above_mean(df)


ABOVE_AVERAGE_SQL = f"""
SELECT reading_id, ts, region, consumption FROM meter_readings
WHERE {_X} > (SELECT avg({_X}) FROM meter_readings) ORDER BY consumption DESC, reading_id
"""


def chronological_order(spark: SparkSession, tables_dir: str, by_region: bool = False) -> DataFrame:
    """Every reading with its position in (ts, id) order, optionally grouped by region first."""
    from meterlake.operators.ordering import with_position

    df = readings(spark, tables_dir).select("reading_id", "ts", "region", "consumption")
    order = [F.col("ts").asc(), F.col("reading_id").asc()]
    if by_region:
        order = [F.col("region").asc_nulls_first()] + order
    return with_position(df, order, "position").select("position", "reading_id", "ts", "region", "consumption")


CHRONOLOGICAL_ORDER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts, reading_id) AS BIGINT) AS position, reading_id, ts, region, consumption
FROM meter_readings
"""


def capacity_utilization(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Readings as a percentage of their region's rated capacity; the ``n`` highest."""
    from meterlake.operators.warehouse import capacity_utilization as cap

    df = readings(spark, tables_dir)
    return cap(df, read_table(spark, tables_dir, "grid_regions"), n)


CAPACITY_UTILIZATION_SQL = f"""
WITH g AS (SELECT region_name, zone, capacity_mw FROM (
  SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY region_id) AS r FROM grid_regions) WHERE r = 1)
SELECT reading_id, ts, region, consumption, zone, capacity_mw,
       {round_value('consumption / capacity_mw * 100')} AS utilization_pct
FROM meter_readings m JOIN g ON m.region = g.region_name WHERE {_X} IS NOT NULL
ORDER BY utilization_pct DESC, consumption DESC, reading_id LIMIT 20
"""


def region_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load profile per region and hour of day: readings, rounded mean and peak consumption."""
    df = readings(spark, tables_dir)
    return df.groupBy("region", F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        exact_avg(nan_to_null("consumption")).alias("avg_kwh"),
        F.round(F.max(nan_to_null("consumption")), 2).alias("peak_kwh"),
    )


REGION_HOUR_PROFILE_SQL = f"""
SELECT region, CAST(hour(ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS readings,
  {exact_mean('consumption')} AS avg_kwh, {round_value(f'max({_X})')} AS peak_kwh
FROM meter_readings GROUP BY region, hour(ts)
"""


def grid_load_ranking(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` grid units per region by total consumption, with their reading counts.

    Readings are aggregated per grid code first (map-side partial aggregation, so a grid carrying a
    large share of all rows adds nothing to the shuffle); only then is the grid dimension joined
    and the small per-grid table ranked.
    """
    from pyspark.sql import Window

    from meterlake.operators.joins import broadcast_if_small

    per_grid = readings(spark, tables_dir).where(F.col("grid_code").isNotNull()).groupBy("grid_code").agg(
        F.count(F.lit(1)).alias("readings"), exact_sum(nan_to_null("consumption")).alias("total_kwh"))
    grids = read_table(spark, tables_dir, "grid_units").select("grid_code", "grid_type", "region_name")
    joined = per_grid.join(broadcast_if_small(grids), "grid_code")
    w = Window.partitionBy("region_name").orderBy(F.col("total_kwh").desc_nulls_last(), F.col("grid_code"))
    return joined.withColumn("grid_rank", F.row_number().over(w).cast("int")).where(F.col("grid_rank") <= k).select(
        "region_name", "grid_code", "grid_type", "readings", "total_kwh", "grid_rank")


GRID_LOAD_RANKING_SQL = f"""
SELECT * FROM (
  SELECT g.region_name, p.grid_code, g.grid_type, p.readings, p.total_kwh,
    CAST(row_number() OVER (PARTITION BY g.region_name ORDER BY p.total_kwh DESC NULLS LAST, p.grid_code) AS INTEGER)
      AS grid_rank
  FROM (SELECT grid_code, CAST(count(*) AS BIGINT) AS readings, {exact_total('consumption')} AS total_kwh
        FROM meter_readings WHERE grid_code IS NOT NULL GROUP BY grid_code) p
  JOIN grid_units g ON p.grid_code = g.grid_code)
WHERE grid_rank <= 5
"""
