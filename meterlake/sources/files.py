"""File and catalog sinks: CSV, region-partitioned Parquet, JSON reports and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamp text written to CSV: microseconds are always spelled out.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Texts read as missing in numeric CSV columns.
MISSING_TOKENS = ("", "NaN", "nan", "NA", "N/A", "null", "NULL", "None")

_CSV_TEXT_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed CSV, one part file per task; text keeps its white space, quotes and commas."""
    df.write.mode(mode).options(**_CSV_TEXT_OPTIONS).csv(path)


def _typed_columns(schema: T.StructType) -> list:
    """Text columns to their declared types: missing-value tokens become null, other text is cast
    under ANSI rules so a value that does not fit raises."""
    cols = []
    for field in schema.fields:
        text = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            cols.append(F.when(text == "", F.lit(None)).otherwise(text).alias(field.name))
            continue
        missing = text.isNull() | text.isin(*MISSING_TOKENS)
        if isinstance(field.dataType, T.TimestampNTZType):
            typed = F.to_timestamp_ntz(text, F.lit(CSV_TIMESTAMP_FORMAT))
        else:
            typed = text.cast(field.dataType)
        cols.append(F.when(missing, F.lit(None).cast(field.dataType)).otherwise(typed).alias(field.name))
    return cols


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with ``schema``, trimming header names and failing on values that do not fit.

    Every column is read as text first so that missing-value tokens in numeric columns become
    null; the typed casts then run under ANSI rules, so a value that does not fit raises instead
    of silently turning into null.
    """
    raw = (
        spark.read.options(**_CSV_TEXT_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("nullValue", "\u0000__never__")
        .csv(path)
    )
    trimmed = raw.toDF(*[c.strip() for c in raw.columns])
    return trimmed.select(*_typed_columns(schema))


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType, source: str = "source_file") -> DataFrame:
    """Read every headed CSV file under ``path`` and tag each row with the file it came from.

    The file name comes from the hidden ``_metadata`` column of the file source, so one scan reads
    all files in parallel and no per-file loop runs on the driver.
    """
    raw = (
        spark.read.options(**_CSV_TEXT_OPTIONS)
        .option("mode", "FAILFAST")
        .option("nullValue", "\u0000__never__")
        .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias(source))
    )
    return raw.select(F.col(source), *_typed_columns(schema))


def write_partitioned(df: DataFrame, path: str, key: str = "region", mode: str = "overwrite") -> None:
    """One folder per key value. No repartition by the key first: a hot key would land in one task."""
    df.write.mode(mode).partitionBy(key).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """Read a key-partitioned dataset with its declared schema (no partition type inference)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*columns)


def write_json_document(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A one-row report as a JSON document (one line) in ``path``."""
    df.coalesce(1).write.mode(mode).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)


def overwrite_table(df: DataFrame, name: str, path: str) -> int:
    """Replace catalog table ``name`` (stored at ``path``) with ``df``; returns the re-read row count."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name).count()


def create_table_if_absent(df: DataFrame, name: str, path: str) -> DataFrame:
    """Materialise ``df`` as ``name`` only when no such table exists; returns the table."""
    df.write.mode("ignore").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def append_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
