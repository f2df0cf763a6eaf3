"""Readers for the stored Parquet tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    Only the columns a plan uses are read and filters reach the scan: Catalyst prunes the
    declared schema down to ``ReadSchema`` and pushes predicates into ``PushedFilters``.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meter_readings")
