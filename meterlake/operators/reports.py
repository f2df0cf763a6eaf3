"""Grouped reports over readings.

Every grouped report is one hash aggregation: a partial aggregate per input partition, one shuffle
of the partial rows keyed by the group, then the final merge. The shuffled volume is the number of
groups per partition, not the number of readings, so a hot region costs nothing extra. Means and
sums are exact before rounding (see ``meterlake.functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.cleaning import is_missing
from meterlake.functions.levels import LEVEL_LABELS, is_peak, load_level
from meterlake.functions.numeric import above, exact, exact_avg, exact_sum, nan_to_null, rounded_max, rounded_min
from meterlake.functions.time import month_key
from meterlake.operators.quantiles import exact_quantiles


def _x(measure: str = "consumption"):
    return nan_to_null(measure)


def global_summary(df: DataFrame, measure: str = "consumption") -> DataFrame:
    x = _x(measure)
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        exact_avg(x).alias("avg_consumption"),
        rounded_max(x).alias("max_consumption"),
        rounded_min(x).alias("min_consumption"),
    )


def region_average(df: DataFrame, key: str = "region", measure: str = "consumption") -> DataFrame:
    """Mean of non-null values and the count of all rows per key (null key is its own group)."""
    return df.groupBy(key).agg(
        exact_avg(_x(measure)).alias("avg_usage"), F.count(F.lit(1)).alias("total")
    )


def region_summary(df: DataFrame, key: str = "region", measure: str = "consumption") -> DataFrame:
    """Per non-null key: rounded mean, max, min and the count of non-null values."""
    x = _x(measure)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            exact_avg(x).alias("avg_consumption"),
            rounded_max(x).alias("max_consumption"),
            rounded_min(x).alias("min_consumption"),
            F.count(x).alias("total_records"),
        )
    )


def region_statistics(df: DataFrame, key: str = "region", measure: str = "consumption") -> DataFrame:
    """Per key (null key kept): rounded mean, and max and min as stored."""
    x = _x(measure)
    return df.groupBy(key).agg(
        exact_avg(x).alias("avg_kwh"), F.max(x).alias("max_kwh"), F.min(x).alias("min_kwh")
    )


def regions_above_threshold(
    df: DataFrame, threshold: float = 300.0, key: str = "region", measure: str = "consumption"
) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(exact_avg(_x(measure)).alias("avg_cons"))
        .where(F.col("avg_cons") > threshold)
    )


def hourly_trend(df: DataFrame, ts: str = "ts", measure: str = "consumption") -> DataFrame:
    return df.groupBy(F.hour(ts).alias("hour")).agg(exact_avg(_x(measure)).alias("avg_consumption"))


def daily_trend(df: DataFrame, ts: str = "ts", measure: str = "consumption") -> DataFrame:
    x = _x(measure)
    return df.groupBy(F.to_date(ts).alias("date")).agg(
        exact_sum(x).alias("total_consumption"), exact_avg(x).alias("avg_consumption")
    )


def monthly_region_report(df: DataFrame, ts: str = "ts", measure: str = "consumption") -> DataFrame:
    x = _x(measure)
    return (
        df.groupBy("region", month_key(ts).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            exact_avg(x).alias("avg_consumption"),
            rounded_max(x).alias("peak_consumption"),
            exact_sum(x).alias("total_consumption"),
        )
        .orderBy(F.col("month").asc(), F.col("region").asc_nulls_first())
    )


def monthly_rollup(df: DataFrame, ts: str = "ts", measure: str = "consumption") -> DataFrame:
    """Region-month cells, region subtotals (level 1) and the grand total (level 2).

    ``rollup`` plans one ``Expand`` and a single aggregation; ``grouping`` flags tell a subtotal
    from a group whose region is null.
    """
    x = _x(measure)
    return (
        df.withColumn("month", month_key(ts))
        .rollup("region", "month")
        .agg(
            (F.grouping("region") + F.grouping("month")).cast("int").alias("level"),
            exact_sum(x).alias("total_kwh"),
            exact_avg(x).alias("avg_kwh"),
            rounded_max(x).alias("peak_kwh"),
        )
        .select("region", "month", "level", "total_kwh", "avg_kwh", "peak_kwh")
    )


def peak_offpeak(df: DataFrame, ts: str = "ts", measure: str = "consumption") -> DataFrame:
    return df.groupBy(is_peak(ts).alias("is_peak")).agg(
        exact_avg(_x(measure)).alias("avg_kwh"), F.count(F.lit(1)).alias("records")
    )


def load_distribution(df: DataFrame, measure: str = "consumption") -> DataFrame:
    """Rows per default load level, listing every level (0 when empty).

    The level list is a fixed four-row table, so the right join against it is cheap.
    """
    spark = df.sparkSession
    levels = spark.createDataFrame([(lbl, i) for i, lbl in enumerate(LEVEL_LABELS)], "load_level string, _o int")
    counts = df.groupBy(load_level(measure).alias("load_level")).agg(F.count(F.lit(1)).alias("count"))
    return (
        F.broadcast(levels)
        .join(counts, "load_level", "left")
        .select("load_level", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "_o")
        .orderBy("_o")
        .drop("_o")
    )


def load_level_counts(df: DataFrame, level: str = "load_level") -> DataFrame:
    """Rows per load level present (levels without rows are absent)."""
    return df.where(F.col(level).isNotNull()).groupBy(level).agg(F.count(F.lit(1)).alias("count"))


def critical_by_region(
    df: DataFrame, threshold: float = 400.0, key: str = "region", measure: str = "consumption"
) -> DataFrame:
    return df.where(above(measure, threshold)).groupBy(key).agg(F.count(F.lit(1)).alias("critical_count"))


def describe_measures(df: DataFrame, measures: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of each measure.

    The measures are stacked into (measure, value) rows, so one grouped aggregation and one
    two-pass quantile run serve all of them; the two small per-measure results join on the name.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("_m")).select("_m.measure", nan_to_null("_m.value").alias("value"))
    stats = long.groupBy("measure").agg(
        F.count("value").alias("count"),
        F.round(F.avg(exact("value")), 2).cast("double").alias("mean"),
        F.round(F.stddev_samp("value"), 2).alias("std"),
        F.round(F.min("value"), 2).alias("min"),
        F.round(F.max("value"), 2).alias("max"),
    )
    quartiles = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["measure"], name="_q")
    order = F.array_position(F.array(*[F.lit(m) for m in measures]), F.col("measure"))
    return stats.join(quartiles, "measure", "left").orderBy(order).select(
        "measure", "count", "mean", "std", "min",
        F.round(F.col("_q")[0], 2).alias("p25"), F.round(F.col("_q")[1], 2).alias("p50"),
        F.round(F.col("_q")[2], 2).alias("p75"), "max",
    )


def distribution_stats(df: DataFrame, measure: str = "consumption") -> DataFrame:
    x = _x(measure)
    q = exact_quantiles(df, measure, [0.5, 0.95, 0.99], name="_q").select("_q").scalar()
    return df.agg(
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("std_pop"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ).withColumn("_q", q).select("mean", "std_pop", "min", "max", F.col("_q")[0].alias("median"),
             F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def regions_covered(df: DataFrame, key: str = "region", order: str = "reading_id") -> DataFrame:
    """Distinct keys in order of first appearance, joined with ', '.

    Each key is reduced to its first position by a grouped ``min`` first, so only one row per
    distinct key reaches the final ordered ``collect_list``.
    """
    firsts = df.groupBy(key).agg(F.min(order).alias("_first"))
    ordered = F.sort_array(F.collect_list(F.struct(F.col("_first"), F.col(key))))
    return firsts.agg(ordered.alias("_k")).select(
        F.array_join(F.transform("_k", lambda s: s[key]), ", ").alias("regions"),
        F.size("_k").cast("int").alias("region_count"),
    )


def region_share(averages: DataFrame, key: str = "region", value: str = "avg_usage") -> DataFrame:
    """Each group's mean as a percentage of the sum of all means, 1 decimal.

    Runs on the small per-region aggregate, so the unpartitioned window sees one row per region.
    """
    total = F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(Window.partitionBy())
    share = F.when(F.col(value).isNull() & (total != 0), F.lit(0.0)).otherwise(
        F.round(F.try_divide(F.col(value), total) * 100, 1)
    )
    return averages.select(F.col(key).alias("name"), F.col(value).alias("value"), share.alias("percent"))


def top_hours(df: DataFrame, n: int = 5, ts: str = "ts", measure: str = "consumption") -> DataFrame:
    return (
        hourly_trend(df, ts, measure)
        .where(F.col("avg_consumption").isNotNull())
        .orderBy(F.col("avg_consumption").desc(), F.col("hour").asc())
        .limit(n)
        .select("hour", F.col("avg_consumption").alias("avg_kwh"))
    )


def file_profile(df: DataFrame, key: str = "source_file") -> DataFrame:
    """Rows, columns and missing cells of each delivered file."""
    data_cols = [c for c in df.columns if c != key]
    measured = [c for c in data_cols if c != "ts"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"missing_{c}") for c in measured]
    out = df.groupBy(key).agg(*aggs)
    total = sum((F.col(f"missing_{c}") for c in measured), F.lit(0).cast("bigint"))
    return out.select(
        key, "rows", F.lit(len(data_cols)).alias("columns"), *[f"missing_{c}" for c in measured],
        total.alias("missing_total"),
    )
