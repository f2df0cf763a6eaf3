"""Discover the jobs that have a DuckDB statement beside them in the library."""

from __future__ import annotations

import importlib

MODULES = [
    "meterlake.plans.reports",
    "meterlake.plans.rows",
    "meterlake.plans.quality",
    "meterlake.plans.loads",
    "meterlake.plans.alerts",
    "meterlake.plans.star",
    "meterlake.plans.meters",
    "meterlake.streaming.messages",
    "meterlake.streaming.keyed",
    "meterlake.streaming.live",
    "meterlake.streaming.baseline",
]

# Results whose row order is part of what they return.
ORDERED = {"monthly_region_report", "above_average", "top_hours", "check_nulls", "load_history",
           }


def jobs_with_sql() -> list[tuple[str, object, str]]:
    found = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if not attr.endswith("_SQL"):
                continue
            job = attr[: -len("_SQL")].lower()
            fn = getattr(mod, job, None)
            if callable(fn) and getattr(fn, "__module__", "") == name:
                found.append((job, fn, getattr(mod, attr)))
    return found
