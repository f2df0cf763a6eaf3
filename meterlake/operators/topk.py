"""Newest, highest and threshold reports.

``orderBy(...).limit(n)`` is planned as ``TakeOrderedAndProject``: every partition keeps its own
top ``n`` and only those rows meet in the final merge, so no full sort or shuffle of the table
happens. Ties are broken by the reading id so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.levels import is_peak, period_label
from meterlake.functions.levels import load_level_report as report_bands
from meterlake.functions.numeric import above, nan_to_null


def latest(df: DataFrame, n: int = 50, ts: str = "ts", tie: str = "reading_id") -> DataFrame:
    return df.orderBy(F.col(ts).desc(), F.col(tie).asc()).limit(n)


def region_filter(df: DataFrame, region: str | None, key: str = "region") -> DataFrame:
    """Exact region filter; a missing, empty or 'All' region keeps every row."""
    if region is None or region == "" or region == "All":
        return df
    return df.where(F.col(key) == F.lit(region))


def latest_readings(df: DataFrame, n: int = 50, region: str | None = None) -> DataFrame:
    return latest(region_filter(df, region), n)


def top_values(df: DataFrame, n: int = 5, measure: str = "consumption", tie: str = "reading_id") -> DataFrame:
    x = nan_to_null(measure)
    return df.where(x.isNotNull()).orderBy(F.col(measure).desc(), F.col(tie).asc()).limit(n)


def latest_critical(df: DataFrame, n: int = 20, threshold: float = 400.0, measure: str = "consumption") -> DataFrame:
    crit = df.where(above(measure, threshold)).withColumn("load_level", F.lit("Critical"))
    return latest(crit, n)


def load_level_report(df: DataFrame, n: int = 30, ts: str = "ts", measure: str = "consumption") -> DataFrame:
    newest = latest(df, n, ts)
    return newest.select(
        ts,
        "region",
        measure,
        F.hour(ts).alias("hour_of_day"),
        period_label(is_peak(ts)).alias("period"),
        report_bands(measure).alias("load_level"),
    )


def above_threshold(df: DataFrame, threshold: float = 300.0, region: str | None = None,
                    measure: str = "consumption", key: str = "region") -> DataFrame:
    """Rows with value strictly above ``threshold`` (null and NaN never pass), optionally one region."""
    out = df.where(above(measure, threshold))
    if region is not None:
        out = out.where(F.col(key) == F.lit(region))
    return out


def above_mean(df: DataFrame, measure: str = "consumption", tie: str = "reading_id") -> DataFrame:
    """Rows strictly above the mean of all values, highest first."""
    x = nan_to_null(measure)
    mean = df.select(F.avg(x)).scalar()
    return df.where(x > mean).orderBy(F.col(measure).desc(), F.col(tie).asc())
