"""Reading the text tables and storing intermediate results where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.session import run_folder
from meterlake.sources.tables import table_path


def text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A text table with the columns that its files carry; Spark reads only those a plan uses."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back, so that it is computed once and a
    lost executor does not bring the work behind it back."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
