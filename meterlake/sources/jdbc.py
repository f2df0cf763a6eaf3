"""Relational tables over JDBC.

Writes go out in batches from every task in parallel; reads are split into ranges of a numeric
column so each task fetches one range. The target database must be reachable from all executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.levels import is_peak, load_level


def operational_rows(clean: DataFrame) -> DataFrame:
    """The six columns the operational table holds (no voltage or frequency)."""
    return clean.select(
        "ts", "region", "consumption", F.hour("ts").alias("hour"), is_peak("ts").alias("is_peak"),
        load_level("consumption").alias("load_level"),
    )


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Append to ``table``, which Spark creates from the frame's schema when it is absent."""
    (
        df.write.mode("append")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    ranges: int,
    where: str | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in ``ranges`` parallel slices of ``column``; ``where`` is pushed to the database.

    Rows outside [lower, upper] still arrive: the first and last slices are open-ended.
    """
    df = spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                         numPartitions=ranges, properties=properties or {})
    return df.where(where) if where else df
