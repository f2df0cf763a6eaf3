"""A versioned reading store on plain Parquet.

Layout under the store folder:

* ``data/version=N/`` - the rows of load N, written in one job partitioned by version;
* ``history/``        - one row per recorded version (operation, rows, description, columns,
  commit time), appended only after the data of those versions is written.

Readers trust only versions present in the history, so a load whose data landed but whose history
row did not (a crash between the two writes) stays invisible and is written again by the next
commit. This assumes a single writer; it is not a transaction log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.loads import dense_version
from meterlake.session import path_exists

OPTIONAL_COLUMNS = ["voltage", "frequency"]
BASE_COLUMNS = ["ts", "region", "consumption"]

HISTORY = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("load_seq", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("num_records", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("commit", T.StringType()),
    ]
)

DATA = T.StructType(
    [
        T.StructField("load_seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("region", T.StringType()),
        T.StructField("consumption", T.DoubleType()),
        T.StructField("voltage", T.DoubleType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("version", T.LongType()),
        T.StructField("commit", T.StringType()),
    ]
)


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """The recorded versions; a store without history (nothing committed yet) has none."""
    if not path_exists(spark, f"{store}/history"):
        return spark.createDataFrame([], HISTORY)
    return spark.read.schema(HISTORY).parquet(f"{store}/history")


def commit_loads(spark: SparkSession, loads: DataFrame, store: str) -> int:
    """Append every load not yet recorded as the next versions; returns the number of new versions."""
    history = read_history(spark, store)
    recorded = history.select("load_seq")
    fresh = loads.join(recorded, "load_seq", "left_anti")
    start = F.coalesce(history.select(F.max("version")).scalar() + 1, F.lit(0))
    versions = dense_version(fresh, "load_seq", start)
    rows = fresh.join(broadcast_if_small(versions), "load_seq")
    data = rows.select(
        "load_seq",
        *BASE_COLUMNS,
        *[F.when(F.array_contains("load_columns", c), F.col(c)).alias(c) for c in OPTIONAL_COLUMNS],
        "version",
    )
    # Data that an interrupted commit left behind carries an id that no history row names, so nobody reads it.
    commit = uuid.uuid4().hex
    data.withColumn("commit", F.lit(commit)).write.mode("append").partitionBy("commit", "version").parquet(f"{store}/data")
    entries = rows.groupBy("version", "load_seq").agg(
        F.first("operation").alias("operation"),
        F.count(F.lit(1)).alias("num_records"),
        F.first("description", ignorenulls=True).alias("description"),
        F.first("load_columns").alias("columns"),
    ).withColumns({"committed_at": F.localtimestamp(), "commit": F.lit(commit)})
    entries = entries.select(*[f.name for f in HISTORY.fields]).cache()
    added = entries.count()
    if added:
        entries.write.mode("append").parquet(f"{store}/history")
    entries.unpersist()
    return added


def read_as_of(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """Rows of versions 0..``version`` (latest when None or too high; none when negative).

    Optional columns appear only when some load up to that version carried them. The version
    filter prunes partitions; the semi join keeps only recorded versions.
    """
    history = read_history(spark, store)
    if version is not None and version < 0:
        return spark.createDataFrame([], T.StructType([f for f in DATA.fields if f.name in BASE_COLUMNS]))
    upto = history if version is None else history.where(F.col("version") <= version)
    carried = upto.select(F.explode("columns").alias("c")).distinct()
    present = {r["c"] for r in carried.collect()}
    cols = BASE_COLUMNS + [c for c in OPTIONAL_COLUMNS if c in present]
    data = spark.read.schema(DATA).parquet(f"{store}/data")
    if version is not None:
        data = data.where(F.col("version") <= version)
    data = data.join(broadcast_if_small(upto.select("version", "commit")), ["version", "commit"], "left_semi")
    return data.select(*cols)


def stored_rows(spark: SparkSession, store: str) -> DataFrame:
    history = read_history(spark, store).select("version", "commit")
    data = spark.read.schema(DATA).parquet(f"{store}/data")
    return data.join(broadcast_if_small(history), ["version", "commit"], "left_semi").select(
        "version", "load_seq", *BASE_COLUMNS, *OPTIONAL_COLUMNS
    )


def load_history(spark: SparkSession, store: str) -> DataFrame:
    return read_history(spark, store).orderBy("version").select("version", "operation", "num_records", "description")


def complete_runs(spark: SparkSession, table: str, part: str, schema: str) -> DataFrame:
    """Rows of ``part`` of a table to which each run appends under its ``run_id``, and last to ``runs``.

    Rows of a run that was interrupted before that are passed over. An absent table is empty.
    """
    def rows(name: str, columns: str) -> DataFrame:
        empty = spark.createDataFrame([], columns)
        return spark.read.schema(empty.schema).parquet(f"{table}/{name}") if path_exists(spark, f"{table}/{name}") else empty

    found = rows(part, schema)
    return found if part == "runs" else found.join(broadcast_if_small(rows("runs", "run_id string").distinct()), "run_id", "left_semi")
