"""Star schema: time, region and grid dimensions, the consumption fact and its reports.

Dimensions are small (one row per hour, region or grid), so facts resolve their keys through
broadcast hash joins behind a size check; the readings are never shuffled for a key lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.levels import is_peak
from meterlake.functions.numeric import exact, exact_avg, exact_sum
from meterlake.functions.time import hour_start, is_weekend, weekday_name
from meterlake.operators.joins import broadcast_if_small

PEAK_LABEL = "Peak (8am–8pm)"
OFF_PEAK_LABEL = "Off-Peak"


def hour_span(readings: DataFrame, ts: str = "ts") -> DataFrame:
    """One row: the first hour of the readings and the number of hours up to the last one."""
    return readings.agg(
        hour_start(F.min(ts)).alias("start"),
        hour_start(F.max(ts)).alias("end"),
    ).select(
        "start",
        (F.timestamp_diff("HOUR", F.col("start"), F.col("end")) + 1).alias("hours"),
    )


def default_hour_span(readings: DataFrame, ts: str = "ts") -> tuple:
    """(first hour, number of hours) covering the readings; one small aggregate read by the driver."""
    row = hour_span(readings, ts).first()
    return row["start"], int(row["hours"] or 0)


def build_dim_time(spark, start, hours: int, partitions: int | None = None) -> DataFrame:
    """One row per hour from ``start``: key 1 for the first hour, calendar parts and peak flag.

    The keys come from ``range``, which generates them in parallel across tasks.
    """
    keys = spark.range(0, hours, 1, partitions) if partitions else spark.range(0, hours)
    t = F.timestamp_add("HOUR", F.col("id"), F.lit(start).cast("timestamp_ntz"))
    return keys.select(
        (F.col("id") + 1).alias("time_key"),
        t.cast("timestamp_ntz").alias("full_datetime"),
    ).select(
        "time_key",
        "full_datetime",
        F.hour("full_datetime").alias("hour"),
        F.dayofmonth("full_datetime").alias("day"),
        F.month("full_datetime").alias("month"),
        F.year("full_datetime").alias("year"),
        weekday_name("full_datetime").alias("day_of_week"),
        is_weekend("full_datetime").alias("is_weekend"),
        is_peak("full_datetime").alias("is_peak_hour"),
    )


def seed_dimension(
    seed: DataFrame,
    name: str,
    order: str,
    key: str,
    target: DataFrame | None = None,
    keep_key: bool = False,
) -> DataFrame:
    """Rows of ``seed`` whose ``name`` is new, first entry per name, keys in insertion order.

    With ``keep_key`` the seed's own key column is kept (the grid dimension); otherwise keys run
    1, 2, ... after the target's largest key. The seed list is a small fixed table, so its
    ordering window runs in one task by design.
    """
    first = Window.partitionBy(name).orderBy(order)
    kept = seed.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).drop("_r")
    if target is not None:
        kept = kept.join(target.select(name), on=name, how="left_anti")
    if keep_key:
        return kept
    base = F.lit(0) if target is None else F.coalesce(target.select(F.max(key)).scalar(), F.lit(0))
    numbered = kept.withColumn(key, base + F.row_number().over(Window.orderBy(order)))
    return numbered


def seed_region_dimension(regions: DataFrame, target: DataFrame | None = None) -> DataFrame:
    out = seed_dimension(regions, "region_name", "region_id", "region_key", target)
    return out.select(F.col("region_key").cast("bigint"), "region_name", "zone", "state", "capacity_mw")


def seed_grid_dimension(grids: DataFrame, target: DataFrame | None = None) -> DataFrame:
    return seed_dimension(grids, "grid_code", "grid_key", "grid_key", target, keep_key=True)


def derive_region_dimension(readings: DataFrame, key: str = "region") -> DataFrame:
    """Distinct region texts in byte order, keyed 1, 2, ...

    ``distinct`` pre-aggregates on every partition, so the ordering window only sees one row per
    region text.
    """
    names = readings.select(F.col(key).alias("region_name")).where(F.col("region_name").isNotNull()).distinct()
    return names.select(
        F.row_number().over(Window.orderBy("region_name")).cast("bigint").alias("region_key"), "region_name"
    )


def stamp_region_key(readings: DataFrame, dim: DataFrame, key: str = "region") -> DataFrame:
    d = broadcast_if_small(dim.select("region_key", F.col("region_name").alias(key)))
    return readings.join(d, on=key, how="inner")


def resolve_keys(readings: DataFrame, dim_time: DataFrame, dim_region: DataFrame, dim_grid: DataFrame,
                 time_rows: int | None = None) -> DataFrame:
    """Readings with their time, region and grid keys (null where no dimension row matches).

    ``time_rows`` is the known size of the time dimension (one row per hour), which spares its count.
    """
    t = broadcast_if_small(dim_time.select("time_key", F.col("full_datetime").alias("_hour")), rows=time_rows)
    r = broadcast_if_small(dim_region.select("region_key", F.col("region_name").alias("region"), "capacity_mw"))
    g = broadcast_if_small(dim_grid.select(F.col("grid_key"), "grid_code"))
    keyed = (
        readings.withColumn("_hour", hour_start("ts"))
        .join(t, "_hour", "left")
        .join(r, "region", "left")
        .join(g, "grid_code", "left")
    )
    return keyed


def split_matched(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with every key, rows lacking a dimension match)."""
    matched = F.col("time_key").isNotNull() & F.col("region_key").isNotNull() & F.col("grid_key").isNotNull()
    return keyed.where(matched), keyed.where(~matched).drop("_hour", "time_key", "region_key", "grid_key", "capacity_mw")


def fact_rows(keyed: DataFrame) -> DataFrame:
    """Fact columns; ``consumption_id`` is unique per row, load factor is kWh over MW (no unit change)."""
    return keyed.select(
        (F.monotonically_increasing_id() + 1).alias("consumption_id"),
        "reading_id",
        "time_key",
        "region_key",
        "grid_key",
        F.col("consumption").alias("consumption_kwh"),
        F.col("voltage").alias("voltage_v"),
        F.col("frequency").alias("frequency_hz"),
        F.round(F.try_divide(F.col("consumption"), F.col("capacity_mw")), 4).alias("load_factor"),
    )


def star_monthly_consumption(fact: DataFrame, dim_region: DataFrame, dim_time: DataFrame) -> DataFrame:
    r = broadcast_if_small(dim_region.select("region_key", "region_name"))
    t = broadcast_if_small(dim_time.select("time_key", "month", "year"))
    joined = fact.join(r, "region_key").join(t, "time_key")
    return joined.groupBy("region_name", "year", "month").agg(
        exact_avg("consumption_kwh").alias("avg_kwh"),
        exact_sum("consumption_kwh").alias("total_kwh"),
        F.round(F.avg(exact("load_factor")) * 100, 2).cast("double").alias("avg_load_pct"),
    ).select("region_name", "month", "year", "avg_kwh", "total_kwh", "avg_load_pct")


def star_peak_analysis(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    t = broadcast_if_small(dim_time.select("time_key", "is_peak_hour"))
    joined = fact.join(t, "time_key")
    return joined.groupBy("is_peak_hour").agg(
        exact_avg("consumption_kwh").alias("avg_kwh"), F.count(F.lit(1)).alias("records")
    ).select(
        F.when(F.col("is_peak_hour") == 1, F.lit(PEAK_LABEL)).otherwise(F.lit(OFF_PEAK_LABEL)).alias("period"),
        "avg_kwh",
        "records",
    )


def capacity_utilization(readings: DataFrame, regions: DataFrame, n: int = 20) -> DataFrame:
    """Readings as a percentage of their region's rated capacity; the ``n`` highest."""
    first = Window.partitionBy("region_name").orderBy("region_id")
    dim = (
        regions.withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") == 1)
        .select(F.col("region_name").alias("region"), "zone", "capacity_mw")
    )
    x = F.nanvl(F.col("consumption"), F.lit(None).cast("double"))
    joined = readings.where(x.isNotNull()).join(broadcast_if_small(dim), "region")
    pct = F.round(F.try_divide(F.col("consumption"), F.col("capacity_mw")) * 100, 2)
    return (
        joined.withColumn("utilization_pct", pct)
        .orderBy(F.col("utilization_pct").desc(), F.col("consumption").desc(), F.col("reading_id").asc())
        .limit(n)
        .select("reading_id", "ts", "region", "consumption", "zone", "capacity_mw", "utilization_pct")
    )
