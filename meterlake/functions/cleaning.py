"""Row predicates of the cleaning rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.schemas import MEASURED


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating-point column."""
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_complete(df: DataFrame, subset: list[str] | None = None) -> Column:
    """True when no column of ``subset`` (default: the measured columns) is missing."""
    names = list(subset) if subset is not None else MEASURED
    return reduce(lambda a, b: a & b, [~is_missing(df, n) for n in names], F.lit(True))


def is_clean(df: DataFrame, keep_zero: bool = False, measure: str = "consumption") -> Column:
    """The standard cleaning rule: a complete reading with positive (or, with keep_zero, non-negative) value."""
    positive = F.col(measure) >= 0 if keep_zero else F.col(measure) > 0
    return is_complete(df) & positive
