"""Anomaly detection over complete readings.

The detectors start from rows complete in the measured columns; duplicates, zeros and negative
values stay in. Global statistics are scalar subqueries (one small aggregate job each), never a
join of a statistics row against the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numeric import nan_to_null, safe_ratio
from meterlake.operators.cleaning import STATS, with_statistics
from meterlake.operators.quantiles import exact_quantiles
from meterlake.operators.ordering import id_block, lookback_window, with_lookback
from meterlake.operators.quality import ORDER_BLOCK


def zscore_anomalies(df: DataFrame, threshold: float = 3.0, measure: str = "consumption") -> DataFrame:
    """Rows whose absolute z-score (sample deviation) exceeds ``threshold``; adds ``zscore``."""
    x = nan_to_null(measure)
    scored = with_statistics(df, m=F.avg(x), s=F.stddev_samp(x))
    mean, std = F.col(STATS)["m"], F.col(STATS)["s"]
    z = F.when(std > 0, F.abs(x - mean) / std)
    return scored.withColumn("zscore", z).where(F.col("zscore") > threshold).drop(STATS)


def iqr_bounds(df: DataFrame, measure: str = "consumption", factor: float = 1.5) -> DataFrame:
    """One row: interpolated quartiles, the fences and the row count."""
    q = exact_quantiles(df, measure, [0.25, 0.75], name="_q").select("_q").scalar()
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("_q", q).select(
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p75"),
        (F.col("_q")[0] - factor * (F.col("_q")[1] - F.col("_q")[0])).alias("lower_bound"),
        (F.col("_q")[1] + factor * (F.col("_q")[1] - F.col("_q")[0])).alias("upper_bound"),
        "rows",
    )


def iqr_anomalies(df: DataFrame, measure: str = "consumption", factor: float = 1.5, bounds: DataFrame | None = None) -> DataFrame:
    """Rows strictly outside the interquartile fences, with the fences attached. ``bounds`` are those of
    :func:`iqr_bounds`, if they are known already."""
    bounds = (bounds or iqr_bounds(df, measure, factor)).select(F.struct("lower_bound", "upper_bound")).scalar()
    x = nan_to_null(measure)
    fenced = df.withColumn("_f", bounds).withColumns(
        {"lower_bound": F.col("_f.lower_bound"), "upper_bound": F.col("_f.upper_bound")}).drop("_f")
    return fenced.where((x < F.col("lower_bound")) | (x > F.col("upper_bound")))


def iqr_report(df: DataFrame, measure: str = "consumption", factor: float = 1.5, bounds: DataFrame | None = None) -> DataFrame:
    """Fences, flagged count and flagged percentage in one row; ``bounds`` as for :func:`iqr_anomalies`."""
    bounds = (bounds or iqr_bounds(df, measure, factor)).select(F.struct("lower_bound", "upper_bound")).scalar()
    x = nan_to_null(measure)
    fenced = df.withColumn("_f", bounds)
    lo, hi = F.col("_f.lower_bound"), F.col("_f.upper_bound")
    flagged = fenced.agg(
        F.first(lo).alias("lower_bound"), F.first(hi).alias("upper_bound"),
        F.count_if((x < lo) | (x > hi)).alias("flagged"), F.count(F.lit(1)).alias("rows"),
    )
    return flagged.select(
        "lower_bound", "upper_bound", "flagged",
        F.round(F.try_divide(F.col("flagged") * 100.0, F.col("rows")), 2).alias("flagged_pct"),
    )


def rolling_spikes(
    df: DataFrame,
    window: int = 5,
    factor: float = 2.0,
    measure: str = "consumption",
    order: str = "reading_id",
    block_size: int = ORDER_BLOCK,
) -> DataFrame:
    """Rows above ``factor`` times the mean of themselves and the ``window - 1`` rows before them.

    The order runs across all regions; the look-back recipe keeps it distributed.
    """
    w = lookback_window([order]).rowsBetween(-(window - 1), 0)
    x = nan_to_null(measure)
    rolled = with_lookback(
        df, [order], id_block(order, block_size), window - 1, {"rolling_avg": F.avg(x).over(w)}
    )
    ratio = F.when(F.col("rolling_avg") != 0, safe_ratio(x, F.col("rolling_avg")))
    return rolled.withColumn("spike_ratio", ratio).where(F.col("spike_ratio") > factor)


def regional_anomalies(
    df: DataFrame, threshold: float = 1.5, key: str = "region", measure: str = "consumption"
) -> DataFrame:
    """Each region's mean scored against the global mean and row-level sample deviation."""
    x = nan_to_null(measure)
    stats = df.select(F.struct(F.avg(x).alias("m"), F.stddev_samp(x).alias("s"))).scalar()
    per = df.groupBy(key).agg(F.avg(x).alias("avg_consumption")).withColumn(STATS, stats)
    mean, std = F.col(STATS)["m"], F.col(STATS)["s"]
    z = F.when(std != 0, (F.col("avg_consumption") - mean) / std)
    return per.withColumn("z_score", z).withColumn(
        "is_anomaly", F.coalesce((F.abs("z_score") > threshold).cast("int"), F.lit(0))
    ).drop(STATS)
