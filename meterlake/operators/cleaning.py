"""Cleaning, imputation, normalisation and enrichment of readings.

Global statistics (means, deviations, medians, extremes) are computed once as scalar subqueries:
Spark runs the aggregate in its own small job (map-side partial aggregation, then one merge) and
feeds the result into the row-level plan as a literal, so no statistics row is joined to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.cleaning import is_clean, is_complete, is_missing
from meterlake.functions.levels import is_peak, load_level
from meterlake.functions.numeric import nan_to_null, safe_ratio
from meterlake.functions.time import weekday_name
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.quantiles import exact_quantiles
from meterlake.schemas import MEASURED
from meterlake.session import cut_lineage


def clean_readings(df: DataFrame, keep_zero: bool = False, measure: str = "consumption") -> DataFrame:
    """Keep complete readings with a positive value (non-negative with ``keep_zero``)."""
    return df.where(is_clean(df, keep_zero=keep_zero, measure=measure))


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any column of ``subset``, default the measured columns."""
    return df.where(is_complete(df, subset if subset is not None else MEASURED))


def cleaning_counts(df: DataFrame, columns: list[str] | None = None, measure: str = "consumption") -> DataFrame:
    """One row: null cells per column (NaN counted as null) and negative readings, in one pass."""
    names = columns if columns is not None else df.columns
    aggs = [F.count_if(is_missing(df, n)).alias(f"null_{n}") for n in names]
    aggs.append(F.count_if(F.col(measure) < 0).alias("negative_rows"))
    aggs.append(F.count(F.lit(1)).alias("input_rows"))
    return df.agg(*aggs)


def enrich_basic(df: DataFrame, ts: str = "ts", measure: str = "consumption") -> DataFrame:
    """Add hour, peak flag and default load level."""
    return df.withColumns(
        {
            "hour": F.hour(ts),
            "is_peak": is_peak(ts),
            "load_level": load_level(measure),
        }
    )


STATS = "_stats"


def with_statistics(df: DataFrame, name: str = STATS, **aggs: Column) -> DataFrame:
    """Attach aggregates of ``df``, computed by one scalar subquery, as the struct column ``name``.

    A scalar subquery runs once for every place the plan refers to it, so it is attached once as a
    column and its fields are read from that column.
    """
    return df.withColumn(name, df.select(F.struct(*[c.alias(n) for n, c in aggs.items()])).scalar())


def _minmax(stats: Column, measure: str) -> Column:
    lo, hi = stats["lo"], stats["hi"]
    return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(measure) - lo) / (hi - lo))


def _zscore(stats: Column, measure: str) -> Column:
    mean, std = stats["m"], stats["s"]
    return F.when(std == 0, F.lit(0.0)).otherwise(safe_ratio(F.col(measure) - mean, std))


def with_minmax(df: DataFrame, name: str, measure: str = "consumption") -> DataFrame:
    """Add ``name`` = (x - min) / (max - min) over all rows of ``df``; 0.0 when the column is constant."""
    s = with_statistics(df, lo=F.min(measure), hi=F.max(measure))
    return s.withColumn(name, _minmax(F.col(STATS), measure)).drop(STATS)


def with_zscore(df: DataFrame, name: str, measure: str = "consumption") -> DataFrame:
    """Add ``name`` = signed (x - mean) / sample deviation over all rows of ``df``.

    0.0 when the deviation is 0; null when it is undefined (a single row).
    """
    s = with_statistics(df, m=F.avg(measure), s=F.stddev_samp(measure))
    return s.withColumn(name, _zscore(F.col(STATS), measure)).drop(STATS)


def with_minmax_and_zscore(df: DataFrame, norm: str, z: str, measure: str = "consumption") -> DataFrame:
    """Both normalisations from a single statistics pass over ``df``."""
    s = with_statistics(df, lo=F.min(measure), hi=F.max(measure), m=F.avg(measure), s=F.stddev_samp(measure))
    return s.withColumns({norm: _minmax(F.col(STATS), measure), z: _zscore(F.col(STATS), measure)}).drop(STATS)


def normalize_minmax(df: DataFrame, measure: str = "consumption") -> DataFrame:
    return with_minmax(df, f"{measure}_normalized", measure)


def normalize_zscore(df: DataFrame, measure: str = "consumption") -> DataFrame:
    return with_zscore(df, f"{measure}_zscore", measure)


def impute_group_median(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Fill missing ``measure`` with the exact median of its ``key`` group; adds ``filled``.

    The medians come from the two-pass exact quantiles of ``meterlake.operators.quantiles`` and
    form a table with one row per key value that is joined back by key: broadcast when its counted
    rows are few, so that the readings stay where they are, and shuffled otherwise.
    """
    medians = cut_lineage(exact_quantiles(df.where(F.col(key).isNotNull()), measure, [0.5], [key]).select(
        key, F.col("quantiles")[0].alias("_group_median")))
    joined = df.join(broadcast_if_small(medians), on=key, how="left")
    missing = F.col(measure).isNull() | F.isnan(measure)
    fill = missing & F.col("_group_median").isNotNull()
    return joined.select(
        *[
            F.when(missing, F.col("_group_median")).otherwise(F.col(measure)).alias(measure)
            if c == measure
            else F.col(c)
            for c in df.columns
        ],
        fill.cast("int").alias("filled"),
    )


def impute_global_median(df: DataFrame, measure: str) -> DataFrame:
    """Fill null ``measure`` with the exact median of all its non-null values."""
    med = exact_quantiles(df, measure, [0.5]).select(F.col("quantiles")[0]).scalar()
    return df.withColumn(measure, F.coalesce(F.col(measure), med))


def downcast_measures(df: DataFrame, measures: list[str], ts: str = "ts") -> DataFrame:
    """Measures as 32-bit floats and the hour of ``ts`` as a byte."""
    return df.withColumns({m: F.col(m).cast("float") for m in measures}).withColumn(
        "hour", F.hour(ts).cast("tinyint")
    )


def with_weekday(df: DataFrame, name: str = "weekday", ts: str = "ts") -> DataFrame:
    return df.withColumn(name, weekday_name(ts))
