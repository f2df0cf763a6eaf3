"""Hourly load of every region a week ahead.

The forecast of an hour is the mean load of like hours in the latest weeks. Which hours are alike (same hour of day, or of
week) and how many weeks count is fitted for each region: the last week before the forecast is forecast in every way,
and the one with the smallest error is used. Readings are reduced to one row per region and hour first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numeric import exact
from meterlake.functions.time import hour_start
from meterlake.operators.quality import VALID_REGIONS
from meterlake.session import cut_lineage, run_folder
from meterlake.sources.tables import readings

WEEK = 168
#: Hours after which a load pattern repeats, and weeks of history.
WAYS = [(period, weeks) for period in (24, WEEK) for weeks in (1, 2, 4, 8, 12)]


def hourly_load(df: DataFrame) -> DataFrame:
    """``region, hour, load`` from the first valid reading's hour to the last one's, 0 without a reading; ``hour`` counts
    from the epoch. Rows that share a reading id count once."""
    regions = ", ".join(f"'{r}'" for r in VALID_REGIONS)
    valid = df.where(f"region in ({regions}) and consumption between 0 and 600")
    once = valid.groupBy("reading_id").agg(F.min(F.struct("ts", "region", "consumption")).alias("r")).select("r.*")
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), hour_start("ts"))
    loads = cut_lineage(once.groupBy("region", hour.alias("hour")).agg(F.sum(exact("consumption")).cast("double").alias("load")))
    span = loads.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null")
    every = span.select(F.explode(F.sequence("first", "last")).alias("hour")).select(
        F.explode(F.array(*map(F.lit, VALID_REGIONS))).alias("region"), "hour")
    return every.join(loads, ["region", "hour"], "left").fillna(0.0, ["load"])


def _forecasts(loads: DataFrame, start: int) -> DataFrame:
    """``region, way, hour, forecast`` for the week from ``start`` on, in every way, from the loads before it."""
    ways = F.explode(F.array(*[F.struct(F.lit(k).alias("way"), F.lit(p).alias("period"), F.lit(w).alias("weeks")) for k, (p, w) in enumerate(WAYS)]))
    phase = F.pmod(F.col("hour") - start, F.col("w.period"))
    past = loads.where(F.col("hour") < start).withColumn("w", ways).where(F.col("hour") >= start - WEEK * F.col("w.weeks"))
    typical = past.groupBy("region", "w.way", phase.alias("phase")).agg(F.avg("load").alias("forecast"))
    ahead = loads.sparkSession.range(start, start + WEEK).select(F.col("id").alias("hour")).withColumn("w", ways).select(
        "hour", "w.way", phase.alias("phase"))
    return ahead.join(typical, ["way", "phase"]).select("region", "way", "hour", "forecast")


def _error(forecast: Column, load: Column) -> Column:
    return F.avg(F.abs(forecast - load))


def week_ahead(loads: DataFrame, start: int) -> DataFrame:
    """``region, hour, forecast`` for the week from ``start`` on; only loads before it are read."""
    past = loads.where(F.col("hour") < start)
    tried = _forecasts(past, start - WEEK).join(past, ["region", "hour"]).groupBy("region", "way").agg(_error(F.col("forecast"), F.col("load")).alias("error"))
    fitted = tried.groupBy("region").agg(F.min_by("way", F.struct("error", "way")).alias("fitted"))
    # Without a week before the last one there is nothing to fit to; the first way is used then.
    return _forecasts(past, start).join(fitted, "region", "left").where("way = coalesce(fitted, 0)").select("region", "hour", "forecast")


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of the last known week from the readings before it, beside the actual load.

    Also written: the forecast of the week after the latest reading, and the mean absolute errors of the forecast and of
    repeating the week before.
    """
    folder = run_folder(spark, "demand_forecast")
    loads = cut_lineage(hourly_load(readings(spark, tables_dir)))
    end = (loads.agg(F.max("hour")).first()[0] or 0) + 1
    hour = F.timestamp_add("HOUR", F.col("hour"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("hour_start")
    known = loads.where(F.col("hour") >= end - WEEK).join(week_ahead(loads, end - WEEK), ["region", "hour"], "left")
    known = cut_lineage(known.withColumn("forecast", F.coalesce("forecast", F.lit(0.0))))
    week_ahead(loads, end).select("region", hour, F.col("forecast").alias("forecast_kwh")).write.parquet(f"{folder}/next_week")
    before = loads.select("region", (F.col("hour") + WEEK).alias("hour"), F.col("load").alias("repeated"))
    known.join(before, ["region", "hour"], "left").agg(
        _error(F.col("forecast"), F.col("load")).alias("forecast_error"),
        _error(F.coalesce("repeated", F.lit(0.0)), F.col("load")).alias("repeated_week_error")).write.parquet(f"{folder}/errors")
    return known.select("region", hour, F.col("load").alias("actual_kwh"), F.col("forecast").alias("forecast_kwh"))
