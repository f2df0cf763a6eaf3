"""Jobs over the region-keyed topic (``keyed_messages``) and consumer offsets.

Committed offsets are a small table (one row per consumer group and partition). Joining it to the
messages is a broadcast hash join on the partition, so the messages are never shuffled for it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.joins import broadcast_if_small
from meterlake.session import path_exists, run_folder
from meterlake.sources.tables import read_table
from meterlake.streaming.sources import batch_folder_writer, file_stream, latest_versions, read_updates, run_available

TOPIC = "keyed_messages"


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Message count and latest offset per partition (a message with a null value still counts)."""
    return messages.groupBy(F.col("topic_partition").alias("partition")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("partition_offset").alias("latest_offset")
    )


def stream_keyed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition of the keyed topic, message count and latest offset, kept up to date by a stream."""
    base = run_folder(spark, "stream_keyed")
    out = partition_offsets(file_stream(spark, tables_dir, TOPIC))
    writer = out.writeStream.outputMode("update").foreachBatch(batch_folder_writer(f"{base}/updates"))
    run_available(writer, f"{base}/_checkpoint")
    return latest_versions(read_updates(spark, f"{base}/updates", out.schema), ["partition"])


STREAM_KEYED_OFFSETS_SQL = """
SELECT topic_partition AS partition, CAST(count(*) AS BIGINT) AS messages, max(partition_offset) AS latest_offset
FROM keyed_messages GROUP BY topic_partition
"""


def group_offsets(offsets: DataFrame, group: str) -> DataFrame:
    return offsets.where(F.col("consumer_group") == group).select(
        F.col("topic_partition"), F.col("committed_offset")
    )


def incremental_read(messages: DataFrame, offsets: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    """Messages at or after the group's committed offset per partition, and the per-partition summary.

    A partition without a committed row starts at 0; the new committed offset is the greatest
    offset + 1, or the old one when nothing was read.
    """
    committed = broadcast_if_small(group_offsets(offsets, group))
    joined = messages.join(committed, "topic_partition", "left").withColumn(
        "committed_offset", F.coalesce("committed_offset", F.lit(0)).cast("bigint")
    )
    unread = joined.where(F.col("partition_offset") >= F.col("committed_offset"))
    summary = joined.groupBy(F.col("topic_partition").alias("region")).agg(
        F.count_if(F.col("partition_offset") >= F.col("committed_offset")).alias("read"),
        F.max("committed_offset").alias("_old"),
        F.max("partition_offset").alias("_top"),
    )
    summary = summary.select(
        "region", "read",
        F.when(F.col("read") > 0, F.col("_top") + 1).otherwise(F.col("_old")).cast("bigint").alias("committed_offset"),
    )
    return unread.drop("committed_offset"), summary


def advance_offsets(offsets: DataFrame, summary: DataFrame, group: str) -> DataFrame:
    """The offsets table with the group's committed offsets replaced by the advanced ones."""
    others = offsets.where(F.col("consumer_group") != group)
    mine = summary.select(
        F.lit(group).alias("consumer_group"), F.col("region").alias("topic_partition"), "committed_offset",
        F.localtimestamp().alias("committed_at"),
    )
    kept = offsets.where(F.col("consumer_group") == group).join(
        mine.select("topic_partition"), "topic_partition", "left_anti"
    ).select(*offsets.columns)
    return others.unionByName(kept).unionByName(mine)


def newest_offsets(spark: SparkSession, path: str) -> DataFrame | None:
    """The offsets that the last completed run stored under ``path``; ``None`` before the first.

    Every run writes a folder of its own, so an interrupted one leaves the earlier offsets as they are.
    """
    if not path_exists(spark, path):
        return None
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    runs = sorted(str(f.getPath()) for f in found if path_exists(spark, f"{f.getPath()}/_SUCCESS"))
    return spark.read.parquet(runs[-1]) if runs else None


def stream_incremental_read(spark: SparkSession, tables_dir: str, group: str = "dash-feed",
                            offsets_path: str | None = None) -> DataFrame:
    """Read the group's unread messages per partition, then store its advanced committed offsets.

    The first run starts from the stored offsets table; the offsets it writes make a second run
    over the same messages read nothing.
    """
    path = offsets_path or run_folder(spark, "consumer_offsets")
    offsets = newest_offsets(spark, path)
    if offsets is None:
        offsets = read_table(spark, tables_dir, "consumer_offsets")
    messages = read_table(spark, tables_dir, TOPIC)
    _, summary = incremental_read(messages, offsets, group)
    staged = f"{run_folder(spark, 'incremental_read')}/summary"
    summary.write.parquet(staged)
    summary = spark.read.parquet(staged)
    advance_offsets(offsets, summary, group).write.parquet(f"{path}/run={time.time_ns()}")
    return summary


STREAM_INCREMENTAL_READ_SQL = """
WITH c AS (SELECT topic_partition, committed_offset FROM consumer_offsets WHERE consumer_group = 'dash-feed')
SELECT m.topic_partition AS region, CAST(count(*) FILTER (WHERE partition_offset >= coalesce(c.committed_offset, 0)) AS BIGINT) AS read,
  CAST(CASE WHEN count(*) FILTER (WHERE partition_offset >= coalesce(c.committed_offset, 0)) > 0
       THEN max(partition_offset) + 1 ELSE max(coalesce(c.committed_offset, 0)) END AS BIGINT) AS committed_offset
FROM keyed_messages m LEFT JOIN c ON m.topic_partition = c.topic_partition GROUP BY m.topic_partition
"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition with messages: committed offset, latest offset and unread messages.

    The committed offsets cut a partition into intervals. Messages are counted once per interval, and a group's
    lag is the sum of the intervals from its own offset on, so only those counts are fanned out to the groups.
    """
    offsets = read_table(spark, tables_dir, "consumer_offsets")
    messages = read_table(spark, tables_dir, TOPIC)
    groups = sorted(r[0] for r in offsets.select("consumer_group").distinct().collect())
    committed = broadcast_if_small(offsets.select("consumer_group", "topic_partition", "committed_offset"))
    # A group without a committed offset starts at 0, so 0 always is one of the cuts.
    cuts = broadcast_if_small(offsets.groupBy("topic_partition").agg(F.collect_set("committed_offset").alias("_cuts")))
    cut = F.array_max(F.filter(F.array_union(F.coalesce("_cuts", F.array().cast("array<bigint>")), F.array(F.lit(0).cast("bigint"))),
                               lambda c: c <= F.col("partition_offset")))
    counts = messages.join(cuts, "topic_partition", "left").groupBy("topic_partition", cut.alias("_from")).agg(
        F.count(F.lit(1)).alias("_n"), F.max("partition_offset").alias("_top"))
    per_group = counts.withColumn("consumer_group", F.explode(F.array(*[F.lit(g) for g in groups])))
    joined = per_group.join(committed, ["consumer_group", "topic_partition"], "left").withColumn(
        "committed_offset", F.coalesce("committed_offset", F.lit(0)).cast("bigint")
    )
    return joined.groupBy("consumer_group", F.col("topic_partition").alias("partition")).agg(
        F.max("committed_offset").alias("committed_offset"),
        F.max("_top").alias("latest_offset"),
        F.coalesce(F.sum(F.when(F.col("_from") >= F.col("committed_offset"), F.col("_n"))), F.lit(0)).alias("lag"),
    )


CONSUMER_LAG_SQL = """
WITH g AS (SELECT DISTINCT consumer_group FROM consumer_offsets),
p AS (SELECT DISTINCT topic_partition FROM keyed_messages),
gp AS (SELECT consumer_group, topic_partition FROM g, p)
SELECT gp.consumer_group, gp.topic_partition AS partition, CAST(coalesce(o.committed_offset, 0) AS BIGINT) AS committed_offset,
  (SELECT max(partition_offset) FROM keyed_messages k WHERE k.topic_partition = gp.topic_partition) AS latest_offset,
  (SELECT CAST(count(*) AS BIGINT) FROM keyed_messages k WHERE k.topic_partition = gp.topic_partition
     AND k.partition_offset >= coalesce(o.committed_offset, 0)) AS lag
FROM gp LEFT JOIN consumer_offsets o ON o.consumer_group = gp.consumer_group AND o.topic_partition = gp.topic_partition
"""
