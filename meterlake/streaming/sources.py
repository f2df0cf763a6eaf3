"""Stream sources and the run helper.

Topics arrive as Parquet files, or folders of them, in a folder. A file stream keeps the list of files it has read in
its checkpoint, so a restarted query reads only new files; with a Kafka topic the same jobs work
on a ``readStream.format("kafka")`` source whose value is parsed into the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterlake.schemas import TABLES
from meterlake.session import any_match, path_exists


def topic_path(folder: str, table: str, pattern: str | None = None) -> str:
    """What holds the topic's messages in ``folder``: files, and folders of part files as Spark writes them."""
    return f"{folder.rstrip('/')}/{pattern or f'{table}*.parquet'}"


def file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    pattern: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder`` with the table's declared schema."""
    reader = spark.readStream.schema(TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(topic_path(folder, table, pattern))


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    table: str,
    starting: str = "earliest",
    max_offsets: int | None = None,
) -> DataFrame:
    """Stream a Kafka topic whose values are JSON objects with the columns of ``table``.

    Needs the Spark Kafka connector on the cluster's classpath. Kafka offsets are kept in the
    query's checkpoint, so a restart resumes after the last committed batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    raw = reader.load()
    parsed = F.from_json(F.col("value").cast("string"), TABLES[table])
    return raw.select(parsed.alias("_m")).select("_m.*")


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; progress and state stay in ``checkpoint``.

    Takes as long as the source needs; a failed micro-batch raises its error.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def topic_rows(spark: SparkSession, folder: str, table: str, pattern: str | None = None) -> int:
    """Messages that the files of a topic hold, counted from the files and not from a query's short progress history."""
    path = topic_path(folder, table, pattern)
    return spark.read.schema(TABLES[table]).parquet(path).count() if any_match(spark, path) else 0


def batch_folder_writer(path: str):
    """A ``foreachBatch`` function writing each micro-batch to its own folder; a replay overwrites it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read what a stream wrote to ``path`` with the stream's own schema (empty when nothing was written)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_updates(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the per-batch update folders written by :func:`batch_folder_writer`."""
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return read_sink(spark, path, full)


def latest_versions(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key across the per-batch update folders."""
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return updates.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "batch_id")
