"""Exact rounding and exact aggregate helpers.

Reports round half away from zero. Means and sums are taken from the exact decimal values of the
readings (each double read as its shortest decimal text), so that a mean sitting on a rounding edge
rounds the same way whatever the partitioning or summation order. Per-row doubles are rounded by
``round``, which Spark applies to the decimal text of the double (1.005 -> 1.01).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale wide enough for every digit of a double in the measured range, with 20 integer digits.
EXACT = "decimal(38,18)"


def nan_to_null(c: Column | str) -> Column:
    """A failed reading stored as NaN becomes SQL null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def above(c: str, threshold: float) -> Column:
    """``c > threshold`` for a double column where NaN never passes.

    Spelled as a plain comparison plus a NaN test (not on a NaN-cleaned expression) so the
    comparison is pushed into the Parquet scan and skips row groups by their statistics.
    """
    return (F.col(c) > threshold) & ~F.isnan(F.col(c))


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, digits)


def exact(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(EXACT)


def exact_avg(c: Column | str, digits: int = 2) -> Column:
    """Mean of the non-null values, rounded half away from zero from the exact mean."""
    return F.round(F.avg(exact(c)), digits).cast("double")


def exact_sum(c: Column | str, digits: int = 2) -> Column:
    """Sum of the non-null values, rounded half away from zero from the exact sum."""
    return F.round(F.sum(exact(c)), digits).cast("double")


def rounded_max(c: Column | str, digits: int = 2) -> Column:
    return F.round(F.max(c), digits)


def rounded_min(c: Column | str, digits: int = 2) -> Column:
    return F.round(F.min(c), digits)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; null instead of an error when the denominator is 0."""
    return F.try_divide(numerator, denominator)
