"""Star-schema jobs: dimensions, the consumption fact and the reports over it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession


from meterlake.operators import warehouse as W
from meterlake.operators.cleaning import clean_readings
from meterlake.plans.sqltext import clean_where, exact_mean, exact_total
from meterlake.session import run_folder
from meterlake.sources.tables import read_table, readings


def build_dim_time(spark: SparkSession, tables_dir: str, start=None, hours: int | None = None) -> DataFrame:
    """The hourly time dimension; by default it spans the hours of the readings, and from an explicit
    ``start`` it reaches the last reading's hour (no rows where that lies before ``start``)."""
    if start is None or hours is None:
        first, span = W.default_hour_span(readings(spark, tables_dir))
        start = datetime.fromisoformat(start) if isinstance(start, str) else start or first
        if hours is None:
            hours = max(0, span - int((start - first).total_seconds() // 3600)) if first else 0
    return W.build_dim_time(spark, start, hours)


BUILD_DIM_TIME_SQL = """
WITH b AS (SELECT date_trunc('hour', min(ts)) AS s, date_trunc('hour', max(ts)) AS e FROM meter_readings),
h AS (SELECT CAST(range + 1 AS BIGINT) AS time_key, s + to_hours(range) AS full_datetime
      FROM b, range(CAST(date_diff('hour', s, e) + 1 AS BIGINT)))
SELECT time_key, CAST(full_datetime AS TIMESTAMP) AS full_datetime, CAST(hour(full_datetime) AS INTEGER) AS hour,
  CAST(day(full_datetime) AS INTEGER) AS day, CAST(month(full_datetime) AS INTEGER) AS month,
  CAST(year(full_datetime) AS INTEGER) AS year, dayname(full_datetime) AS day_of_week,
  CAST(CASE WHEN isodow(full_datetime) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CAST(CASE WHEN hour(full_datetime) BETWEEN 8 AND 20 THEN 1 ELSE 0 END AS INTEGER) AS is_peak_hour
FROM h
"""


def seed_region_dimension(spark: SparkSession, tables_dir: str, target: DataFrame | None = None) -> DataFrame:
    """Region dimension from the seed list: first entry per name, keys in insertion order.

    The grid dimension is seeded alongside from the grid units and written next to it.
    """
    base = run_folder(spark, "dimensions")
    regions = W.seed_region_dimension(read_table(spark, tables_dir, "grid_regions"), target)
    regions.write.mode("append").parquet(f"{base}/dim_region")
    grids = W.seed_grid_dimension(read_table(spark, tables_dir, "grid_units"))
    grids.write.mode("append").parquet(f"{base}/dim_grid")
    return spark.read.parquet(f"{base}/dim_region")


SEED_REGION_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY region_id) AS BIGINT) AS region_key, region_name, zone, state, capacity_mw
FROM (SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY region_id) AS r FROM grid_regions) WHERE r = 1
"""


def derive_region_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region dimension from the cleaned readings, keys in byte order; writes the keyed fact too."""
    base = run_folder(spark, "derived_dimension")
    clean = clean_readings(readings(spark, tables_dir))
    W.derive_region_dimension(clean).write.mode("overwrite").parquet(f"{base}/dim_region")
    dim = spark.read.parquet(f"{base}/dim_region")
    W.stamp_region_key(clean, dim).select("reading_id", "ts", "region_key", "consumption").write.mode(
        "overwrite").parquet(f"{base}/fact")
    return dim


DERIVE_REGION_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY region COLLATE C) AS BIGINT) AS region_key, region AS region_name
FROM (SELECT DISTINCT region FROM meter_readings WHERE {clean_where()})
"""


def star_tables(spark: SparkSession, tables_dir: str, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the dimensions and the fact under ``base``; returns (fact, time dimension, region dimension)."""
    raw = readings(spark, tables_dir)
    start, hours = W.default_hour_span(raw)
    W.build_dim_time(spark, start, hours).write.mode("overwrite").parquet(f"{base}/dim_time")
    W.seed_region_dimension(read_table(spark, tables_dir, "grid_regions")).write.mode("overwrite").parquet(
        f"{base}/dim_region")
    W.seed_grid_dimension(read_table(spark, tables_dir, "grid_units")).write.mode("overwrite").parquet(
        f"{base}/dim_grid")
    dim_time = spark.read.parquet(f"{base}/dim_time")
    dim_region = spark.read.parquet(f"{base}/dim_region")
    dim_grid = spark.read.parquet(f"{base}/dim_grid")
    # Rejects are a second pass over the same broadcast joins: cheaper than caching every keyed row.
    keyed = W.resolve_keys(clean_readings(raw), dim_time, dim_region, dim_grid, time_rows=hours)
    matched, rejected = W.split_matched(keyed)
    W.fact_rows(matched).write.mode("overwrite").parquet(f"{base}/fact")
    rejected.write.mode("overwrite").parquet(f"{base}/rejected")
    return spark.read.parquet(f"{base}/fact"), dim_time, dim_region


def star_frames(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The fact, time dimension and region dimension as plans, without writing them.

    Reports over the star read the fact straight from this plan: one scan of the readings with
    broadcast key lookups, then their own aggregate.
    """
    raw = readings(spark, tables_dir)
    start, hours = W.default_hour_span(raw)
    dim_time = W.build_dim_time(spark, start, hours)
    dim_region = W.seed_region_dimension(read_table(spark, tables_dir, "grid_regions"))
    dim_grid = W.seed_grid_dimension(read_table(spark, tables_dir, "grid_units"))
    keyed = W.resolve_keys(clean_readings(raw), dim_time, dim_region, dim_grid, time_rows=hours)
    matched, _ = W.split_matched(keyed)
    return W.fact_rows(matched), dim_time, dim_region


def build_consumption_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumption fact with time, region and grid keys and load factor; unmatched rows rejected."""
    fact, _, _ = star_tables(spark, tables_dir, run_folder(spark, "star"))
    return fact


_FACT_BASE = f"""
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY region_id) AS rn
           FROM grid_regions) WHERE rn = 1),
g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY grid_code ORDER BY grid_key) AS rn
      FROM grid_units) WHERE rn = 1),
f AS (SELECT m.*, r.capacity_mw, r.region_name FROM meter_readings m JOIN r ON m.region = r.region_name
      JOIN g ON m.grid_code = g.grid_code WHERE {clean_where().replace('ts IS', 'm.ts IS')})
"""

# Fact rows without their surrogate id, which is unique but arbitrary.
CONSUMPTION_FACT_ROWS_SQL = _FACT_BASE + """
, k AS (SELECT date_trunc('hour', min(ts)) AS s FROM meter_readings)
SELECT f.reading_id, CAST(date_diff('hour', k.s, date_trunc('hour', f.ts)) + 1 AS BIGINT) AS time_key,
  CAST(dense_rank() OVER (ORDER BY r0.region_id) AS BIGINT) AS region_key_rank, g.grid_key,
  f.consumption AS consumption_kwh, f.voltage AS voltage_v, f.frequency AS frequency_hz,
  CAST(round(CAST(CAST(f.consumption / f.capacity_mw AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) AS load_factor
FROM f, k, grid_units g, r r0 WHERE g.grid_code = f.grid_code AND r0.region_name = f.region_name
"""


def star_monthly_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, total and mean load percentage of consumption per region and calendar month."""
    fact, dim_time, dim_region = star_frames(spark, tables_dir)
    return W.star_monthly_consumption(fact, dim_region, dim_time)


STAR_MONTHLY_CONSUMPTION_SQL = _FACT_BASE + f"""
SELECT region_name, CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year,
  {exact_mean('consumption')} AS avg_kwh, {exact_total('consumption')} AS total_kwh,
  {exact_mean('round(consumption / capacity_mw, 4) * 100')} AS avg_load_pct
FROM f GROUP BY region_name, year(ts), month(ts)
"""


def star_peak_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean consumption and row count of peak versus off-peak hours over the fact."""
    fact, dim_time, _ = star_frames(spark, tables_dir)
    return W.star_peak_analysis(fact, dim_time)


STAR_PEAK_ANALYSIS_SQL = _FACT_BASE + f"""
SELECT CASE WHEN hour(ts) BETWEEN 8 AND 20 THEN 'Peak (8am–8pm)' ELSE 'Off-Peak' END AS period,
  {exact_mean('consumption')} AS avg_kwh, CAST(count(*) AS BIGINT) AS records FROM f GROUP BY 1
"""


