"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterlake.operators import anomaly as A
from meterlake.operators import reports as R
from meterlake.operators import windows as W
from meterlake.operators.cleaning import impute_group_median
from meterlake.sources.tables import readings

CASES = {
    "monthly_region_report": lambda df: R.monthly_region_report(df),
    "monthly_rollup": lambda df: R.monthly_rollup(df),
    "describe": lambda df: R.describe_measures(df, ["consumption", "voltage"]),
    "running_total": lambda df: W.running_total(df.select("reading_id", "ts", "region", "consumption")),
    "moving_average": lambda df: W.moving_average(df.select("reading_id", "ts", "region", "consumption")),
    "rank": lambda df: W.consumption_rank(df.select("reading_id", "ts", "region", "consumption")),
    "median": lambda df: impute_group_median(df, "consumption", "region"),
    "spikes": lambda df: A.rolling_spikes(df.where(F.col("consumption").isNotNull()).select(
        "reading_id", "consumption"), block_size=997),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_on_one_or_many_partitions(spark, odd_dir, name):
    base = readings(spark, odd_dir)
    one = CASES[name](base.coalesce(1)).collect()
    many = CASES[name](base.repartition(13, "ts")).collect()
    assert sorted(map(_key, one)) == sorted(map(_key, many))


def _key(row):
    # NaN never equals itself, so compare the text of each value.
    return tuple((v is None, str(v)) for v in row)
