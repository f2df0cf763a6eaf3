"""Every job with a DuckDB statement returns exactly what the statement returns.

Runs over the smallest table set and over the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from compare import assert_same
from jobs import ORDERED, jobs_with_sql

JOBS = jobs_with_sql()


@pytest.mark.parametrize("job,fn,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql_on_odd_tables(spark, odd_dir, job, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql, ordered=job in ORDERED)


@pytest.mark.parametrize("job,fn,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql_on_small_tables(spark, small_dir, job, fn, sql):
    assert_same(fn(spark, small_dir), small_dir, sql, ordered=job in ORDERED)


def test_every_registered_statement_is_discovered():
    names = {j[0] for j in JOBS}
    assert len(names) >= 85
