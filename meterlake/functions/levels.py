"""Load-level bands and peak periods.

Three band rules are in use and disagree exactly at the band edges:

* default, right-closed: (0, 200] Low, (200, 300] Normal, (300, 400] High, above Critical, and
  null for readings at or below zero;
* left-closed (warehouse queries): below 200 Low, below 300 Normal, below 400 High, else Critical;
* report bands: above 400 Critical, [300, 400] High, [200, 300) Normal, otherwise Low.

A null or NaN reading has no level under any rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band edges and labels of the load levels, lowest band first.
DEFAULT_EDGES = (0.0, 200.0, 300.0, 400.0)
LEVEL_LABELS = ("Low", "Normal", "High", "Critical")
# Peak hours, inclusive at both ends (so 20:59:59 is still peak).
PEAK_FIRST_HOUR, PEAK_LAST_HOUR = 8, 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _valid(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def load_level(
    x: Column | str,
    edges: tuple[float, ...] = DEFAULT_EDGES,
    labels: tuple[str, ...] = LEVEL_LABELS,
) -> Column:
    """Right-closed bands: (e0, e1] -> labels[0], ..., above the last edge -> labels[-1]."""
    v = _col(x)
    expr = F.when(~_valid(v) | (v <= edges[0]), F.lit(None).cast("string"))
    for upper, label in zip(edges[1:], labels[:-1]):
        expr = expr.when(v <= upper, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def load_level_left_closed(
    x: Column | str,
    edges: tuple[float, ...] = DEFAULT_EDGES[1:],
    labels: tuple[str, ...] = LEVEL_LABELS,
) -> Column:
    """Left-closed bands: below edges[0] -> labels[0], ..., at or above the last edge -> labels[-1]."""
    v = _col(x)
    expr = F.when(~_valid(v), F.lit(None).cast("string"))
    for upper, label in zip(edges, labels[:-1]):
        expr = expr.when(v < upper, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def load_level_report(x: Column | str) -> Column:
    """Report bands: > 400 Critical, 300..400 High, 200..<300 Normal, otherwise Low."""
    v = _col(x)
    return (
        F.when(~_valid(v), F.lit(None).cast("string"))
        .when(v > 400, "Critical")
        .when(v >= 300, "High")
        .when(v >= 200, "Normal")
        .otherwise("Low")
    )


def is_peak(ts: Column | str) -> Column:
    return F.hour(_col(ts)).between(PEAK_FIRST_HOUR, PEAK_LAST_HOUR).cast("int")


def period_label(peak_flag: Column | str, peak: str = "Peak", off_peak: str = "Off-Peak") -> Column:
    return F.when(_col(peak_flag) == 1, F.lit(peak)).otherwise(F.lit(off_peak))
