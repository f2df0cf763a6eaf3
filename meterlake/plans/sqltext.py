"""DuckDB SQL fragments used to state, independently of Spark, what the reports return.

The statements beside each job are written for DuckDB over the stored tables (each registered as a
view under its table name). These helpers spell out the two rules every report shares: NaN counts
as null, and means and sums are rounded half away from zero from their exact decimal value (the
exact sum is taken as a decimal, then divided with integer arithmetic so no binary rounding can
move a value across a rounding edge).
"""

from __future__ import annotations


def nn(x: str) -> str:
    """NaN as null."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def dec(x: str) -> str:
    """The exact decimal value of a double, read from its shortest text."""
    return f"CAST(CAST({nn(x)} AS VARCHAR) AS DECIMAL(38,18))"


def _units(total: str) -> str:
    # A DECIMAL(38,18) always prints 18 fraction digits, so dropping the point gives value * 1e18.
    return f"CAST(replace(CAST({total} AS VARCHAR), '.', '') AS HUGEINT)"


def _round_ratio(units: str, count: str, digits: int) -> str:
    # round_half_away(units / (count * 1e18) * 10^digits) / 10^digits
    d = f"(CAST({count} AS HUGEINT) * CAST({10 ** (18 - digits)} AS HUGEINT))"
    q = f"((abs({units}) * 2 + {d}) // (2 * {d}))"
    return f"(CAST(sign({units}) * {q} AS DOUBLE) / {10 ** digits} + 0.0)"


def exact_mean(x: str, digits: int = 2) -> str:
    """Mean of non-null values rounded half away from zero; null when there is none."""
    total = f"sum({dec(x)})"
    n = f"count({nn(x)})"
    return f"(CASE WHEN {n} = 0 THEN NULL ELSE {_round_ratio(_units(total), n, digits)} END)"


def window_mean(x: str, window: str, digits: int = 2) -> str:
    """As :func:`exact_mean`, over a named window."""
    total = f"sum({dec(x)}) OVER {window}"
    n = f"count({nn(x)}) OVER {window}"
    return f"(CASE WHEN {n} = 0 THEN NULL ELSE {_round_ratio(_units(total), n, digits)} END)"


def window_total(x: str, window: str, digits: int = 2) -> str:
    total = f"sum({dec(x)}) OVER {window}"
    n = f"count({nn(x)}) OVER {window}"
    return f"(CASE WHEN {n} = 0 THEN NULL ELSE {_round_ratio(_units(total), '1', digits)} END)"


def exact_total(x: str, digits: int = 2) -> str:
    total = f"sum({dec(x)})"
    n = f"count({nn(x)})"
    return f"(CASE WHEN {n} = 0 THEN NULL ELSE {_round_ratio(_units(total), '1', digits)} END)"


def round_value(x: str, digits: int = 2) -> str:
    """A single double rounded half away from zero on its decimal text."""
    return f"(CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {digits}) AS DOUBLE) + 0.0)"


def clean_where(keep_zero: bool = False) -> str:
    op = ">=" if keep_zero else ">"
    return (
        "ts IS NOT NULL AND region IS NOT NULL AND consumption IS NOT NULL AND NOT isnan(consumption) "
        "AND voltage IS NOT NULL AND NOT isnan(voltage) AND frequency IS NOT NULL AND NOT isnan(frequency) "
        f"AND consumption {op} 0"
    )


def complete_where() -> str:
    return (
        "ts IS NOT NULL AND region IS NOT NULL AND consumption IS NOT NULL AND NOT isnan(consumption) "
        "AND voltage IS NOT NULL AND NOT isnan(voltage) AND frequency IS NOT NULL AND NOT isnan(frequency)"
    )


def level_default(x: str = "consumption") -> str:
    return (
        f"CASE WHEN {x} IS NULL OR isnan({x}) OR {x} <= 0 THEN NULL WHEN {x} <= 200 THEN 'Low' "
        f"WHEN {x} <= 300 THEN 'Normal' WHEN {x} <= 400 THEN 'High' ELSE 'Critical' END"
    )


def level_left_closed(x: str = "consumption") -> str:
    return (
        f"CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL WHEN {x} < 200 THEN 'Low' "
        f"WHEN {x} < 300 THEN 'Normal' WHEN {x} < 400 THEN 'High' ELSE 'Critical' END"
    )


def peak(ts: str = "ts") -> str:
    return f"CAST(CASE WHEN hour({ts}) BETWEEN 8 AND 20 THEN 1 ELSE 0 END AS INTEGER)"
