"""Data-quality checks over readings.

Row-level checks (nulls, range, categories) are fused into one aggregate so the table is scanned
once for all of them. Duplicates need a grouping by the full row, and export-order checks need the
look-back recipe of :mod:`meterlake.operators.ordering`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.cleaning import is_complete, is_missing
from meterlake.functions.numeric import nan_to_null
from meterlake.operators.ordering import id_block, lookback_window, with_lookback

# The region names a reading may carry, exactly as written.
VALID_REGIONS = ("North", "South", "East", "West")
# Ids per block for export-order checks; a block is the unit of work of one window task.
ORDER_BLOCK = 1 << 20


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column in table order: column_name, null_count (NaN counted as null)."""
    names = columns if columns is not None else df.columns
    wide = df.agg(*[F.count_if(is_missing(df, n)).alias(n) for n in names])
    pairs = [F.struct(F.lit(n).alias("column_name"), F.col(n).cast("bigint").alias("null_count")) for n in names]
    return wide.select(F.inline(F.array(*pairs)))


def missing_cells(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Aggregate: null cells over ``columns`` (NaN counted as null)."""
    names = columns if columns is not None else df.columns
    return reduce(lambda a, b: a + b, [F.count_if(is_missing(df, n)) for n in names])


def duplicate_count(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: sum over groups of identical rows of (size - 1); nulls equal nulls, NaN equals NaN.

    Grouping treats null keys as one group and normalises NaN, so a plain ``groupBy`` gives the
    pandas notion of identical rows. The groups are pre-aggregated map-side.
    """
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def out_of_range(x: Column, low: float, high: float) -> Column:
    return (x < low) | (x > high)


def range_check(
    df: DataFrame, low: float = 0.0, high: float = 600.0, measure: str = "consumption", order: str = "reading_id",
    samples: int = 3,
) -> DataFrame:
    """Violations of [low, high] (null and NaN pass) and the first few violating values by id.

    The samples come from a top-k by ``order`` over the violating rows only.
    """
    x = nan_to_null(measure)
    bad = df.where(out_of_range(x, low, high)).select(F.col(order).alias("o"), F.round(x, 1).alias("v"))
    count = bad.select(F.count(F.lit(1))).scalar()
    firsts = bad.orderBy("o").limit(samples).agg(F.sort_array(F.collect_list(F.struct("o", "v"))).alias("_s"))
    return firsts.select(count.alias("violations"), F.transform("_s", lambda s: s["v"]).alias("samples"))


def invalid_category(c: Column, valid: tuple[str, ...] = VALID_REGIONS) -> Column:
    """True unless the value is exactly one of ``valid``; null is invalid."""
    return ~F.coalesce(c.isin(*valid), F.lit(False))


def category_check(df: DataFrame, key: str = "region", valid: tuple[str, ...] = VALID_REGIONS) -> DataFrame:
    return df.agg(F.count_if(invalid_category(F.col(key), valid)).cast("bigint").alias("invalid"))


def with_previous(
    df: DataFrame, col: str, order: str = "reading_id", name: str = "_prev", block_size: int = ORDER_BLOCK
) -> DataFrame:
    """Add the value of ``col`` on the row just before in ``order`` (null for the first row)."""
    w = lookback_window([order])
    return with_lookback(df, [order], id_block(order, block_size), 1, {name: F.lag(col, 1).over(w)})


def late_flag(df: DataFrame, ts: str = "ts", order: str = "reading_id", name: str = "_late",
              block_size: int = ORDER_BLOCK) -> DataFrame:
    """Add ``name``: ts strictly earlier than the ts of the previous row in ``order``."""
    prev = with_previous(df, ts, order, "_prev_ts", block_size)
    return prev.withColumn(name, F.coalesce(F.col(ts) < F.col("_prev_ts"), F.lit(False))).drop("_prev_ts")


def timestamp_order_check(df: DataFrame, ts: str = "ts", order: str = "reading_id",
                          block_size: int = ORDER_BLOCK) -> DataFrame:
    flagged = late_flag(df.select(order, ts), ts, order, "_late", block_size)
    return flagged.agg(F.count_if("_late").cast("bigint").alias("out_of_order"))


def validation_suite(
    df: DataFrame,
    compare: list[str],
    low: float = 0.0,
    high: float = 600.0,
    measure: str = "consumption",
    key: str = "region",
    ts: str = "ts",
    order: str = "reading_id",
    block_size: int = ORDER_BLOCK,
    ordered: DataFrame | None = None,
) -> DataFrame:
    """The five standard checks, in order, with count, PASS/FAIL status and a detail text.

    ``ordered`` has the columns ``order`` and ``ts`` of the same rows, where they are stored more cheaply.
    """
    x = nan_to_null(measure)
    fused = df.agg(
        missing_cells(df).alias("nulls"),
        F.count_if(out_of_range(x, low, high)).alias("range"),
        F.count_if(invalid_category(F.col(key))).alias("categories"),
    )
    fused = fused.withColumns({
        "duplicates": duplicate_count(df, compare).select("duplicates").scalar(),
        "timestamp_order": timestamp_order_check(df if ordered is None else ordered, ts, order, block_size).select("out_of_order").scalar(),
    })
    checks = [
        ("nulls", F.col("nulls"), "null cells over all columns"),
        ("duplicates", F.col("duplicates"), "rows repeating an earlier row apart from its id"),
        ("range", F.col("range"), f"{measure} outside [{low:g}, {high:g}]"),
        ("categories", F.col("categories"), f"{key} not one of {', '.join(VALID_REGIONS)}"),
        ("timestamp_order", F.col("timestamp_order"), f"{ts} earlier than the previous row by {order}"),
    ]
    rows = [
        F.struct(
            F.lit(name).alias("check_name"),
            value.cast("bigint").alias("issue_count"),
            F.when(value > 0, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("status"),
            F.lit(detail).alias("detail"),
        )
        for name, value, detail in checks
    ]
    return fused.select(F.inline(F.array(*rows)))


def validation_summary(df: DataFrame, compare: list[str], low: float = 50.0, high: float = 600.0,
                       measure: str = "consumption") -> DataFrame:
    x = nan_to_null(measure)
    dups = duplicate_count(df, compare).select("duplicates").scalar()
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        missing_cells(df).cast("bigint").alias("missing_values"),
        F.count_if(out_of_range(x, low, high)).cast("bigint").alias("out_of_range"),
    ).select("total_rows", dups.alias("duplicates"), "missing_values", "out_of_range")


def flag_invalid(
    df: DataFrame,
    low: float = 0.0,
    high: float = 600.0,
    measure: str = "consumption",
    key: str = "region",
    ts: str = "ts",
    order: str = "reading_id",
    block_size: int = ORDER_BLOCK,
) -> DataFrame:
    """Every row failing a check, with its reasons in a fixed order."""
    x = nan_to_null(measure)
    flagged = late_flag(df, ts, order, "_late", block_size)
    reasons = F.array_compact(
        F.array(
            F.when(~is_complete(df), F.lit("missing")),
            F.when(out_of_range(x, low, high), F.lit("out_of_range")),
            F.when(invalid_category(F.col(key)), F.lit("bad_region")),
            F.when(F.col("_late"), F.lit("late")),
        )
    )
    return flagged.withColumn("reasons", reasons).where(F.size("reasons") > 0).drop("_late")
