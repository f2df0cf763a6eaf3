"""Keeping an operational readings table current from the reading topic, and watching how late its messages are.

Both jobs compare a message with those of smaller offsets, also of earlier micro-batches. What the next micro-batch needs
of the ones before it, one row, is stored beside the output of every batch. A batch that is replayed after a
failure starts from the same row and overwrites its own folders, so a stop and restart changes nothing.
The topic delivers its offsets in rising order; their order within a micro-batch does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.levels import is_peak, load_level
from meterlake.functions.time import parse_message_time
from meterlake.operators.ordering import id_block, lookback_window, with_lookback
from meterlake.operators.quality import ORDER_BLOCK
from meterlake.plans.sqltext import level_default, peak
from meterlake.session import cut_lineage, run_folder
from meterlake.streaming.messages import STREAM_INGEST_MESSAGES_SQL, TOPIC
from meterlake.streaming.sources import batch_folder_writer, file_stream, read_updates, run_available

PAYLOAD = ["msg_time", "region", "consumption", "voltage"]
LIVE_READINGS = ("msg_offset long, event_ts timestamp_ntz, region string, consumption double, voltage double, hour int, "
                 "is_peak int, load_level string")


def with_outcome(messages: DataFrame, before: DataFrame, block_size: int = ORDER_BLOCK) -> DataFrame:
    """``messages`` with ``event_ts`` and ``outcome``: 'retry' where the payload repeats that of the next smaller
    offset, else 'loaded' or 'quarantined'. ``before`` has the last message of the earlier ones, if there is one."""
    rows = messages.withColumn("new", F.lit(True)).unionByName(before.withColumn("new", F.lit(False)))
    previous = F.lag(F.struct(*PAYLOAD)).over(lookback_window(["msg_offset"]))
    rows = with_lookback(rows, ["msg_offset"], id_block("msg_offset", block_size), 1, {"previous": previous}).where("new")
    event_ts = parse_message_time("msg_time")
    usable = event_ts.isNotNull() & F.expr("region is not null and voltage is not null and consumption > 0 and not isnan(consumption)")
    # The first message has no previous one; a struct, even of nulls, is never equal to that.
    outcome = F.when(F.struct(*PAYLOAD).eqNullSafe(F.col("previous")), "retry").when(usable, "loaded").otherwise("quarantined")
    return rows.withColumns({"event_ts": event_ts, "outcome": outcome}).drop("previous", "new")


def load_live_readings(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append the stream's usable messages to the table ``path``/readings and the others to ``path``/quarantine, with
    their raw values; returns the readings. ``path``/report counts both and the retries by micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = batch.select("msg_offset", *PAYLOAD)
        before = columns.limit(0) if not batch_id else spark.read.schema(columns.schema).parquet(f"{path}/last/batch_id={batch_id - 1}")
        told = cut_lineage(with_outcome(columns, before))
        loaded = told.where("outcome = 'loaded'").select(
            "msg_offset", "event_ts", "region", "consumption", "voltage", F.hour("event_ts").alias("hour"),
            is_peak("event_ts").alias("is_peak"), load_level("consumption").alias("load_level"))
        batch_folder_writer(f"{path}/readings")(loaded, batch_id)
        batch_folder_writer(f"{path}/quarantine")(told.where("outcome = 'quarantined'").select(columns.columns), batch_id)
        batch_folder_writer(f"{path}/report")(told.agg(*[
            F.count_if(F.col("outcome") == o).alias(n) for o, n in (("retry", "retries"), ("loaded", "loaded"), ("quarantined", "quarantined"))]), batch_id)
        last = before.unionByName(columns).orderBy(F.desc("msg_offset")).limit(1)
        batch_folder_writer(f"{path}/last")(last, batch_id)

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
    spark = stream.sparkSession
    return read_updates(spark, f"{path}/readings", spark.createDataFrame([], LIVE_READINGS).schema).drop("batch_id")


def live_load_report(spark: SparkSession, path: str) -> DataFrame:
    """Retries, loaded and quarantined messages of all micro-batches that were written to ``path``."""
    schema = spark.createDataFrame([], "retries long, loaded long, quarantined long").schema
    return read_updates(spark, f"{path}/report", schema).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in schema.names])


def live_readings_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the reading topic into a readings table: retries dropped, readings enriched, unusable messages quarantined."""
    base = run_folder(spark, "live_readings")
    return load_live_readings(file_stream(spark, tables_dir, TOPIC), base, f"{base}/_checkpoint")


LIVE_READINGS_LOAD_SQL = f"""
WITH m AS (SELECT *, lag({{'t': msg_time, 'r': region, 'c': consumption, 'v': voltage}}) OVER (ORDER BY msg_offset) AS previous,
  row_number() OVER (ORDER BY msg_offset) AS place FROM stream_messages),
fresh AS (SELECT msg_offset FROM m WHERE place = 1 OR NOT (msg_time IS NOT DISTINCT FROM previous.t AND region IS NOT DISTINCT FROM previous.r
  AND consumption IS NOT DISTINCT FROM previous.c AND voltage IS NOT DISTINCT FROM previous.v)),
r AS (SELECT p.msg_offset, event_ts AS ts, region, consumption, voltage FROM ({STREAM_INGEST_MESSAGES_SQL}) p JOIN fresh USING (msg_offset))
SELECT msg_offset, ts AS event_ts, region, consumption, voltage, CAST(hour(ts) AS INTEGER) AS hour, {peak()} AS is_peak, {level_default()} AS load_level
FROM r WHERE ts IS NOT NULL AND region IS NOT NULL AND voltage IS NOT NULL AND consumption > 0 AND NOT isnan(consumption)
"""


#: Offsets whose greatest event time is found together.
LATENESS_BLOCK = 1 << 16


def with_delay(messages: DataFrame, latest: int | None, block_size: int = LATENESS_BLOCK) -> DataFrame:
    """``msg_offset, event, delay`` in microseconds: how far each message's event time is behind the greatest one of
    smaller offsets, ``latest`` for those before ``messages``. Null without a valid time or an earlier message.

    A block's greatest time is carried to the next blocks, so only the offsets of one block are sorted together.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rows = messages.select("msg_offset", F.timestamp_diff("MICROSECOND", epoch, parse_message_time("msg_time")).alias("event"),
                           id_block("msg_offset", block_size).alias("block"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("block").agg(F.max("event").alias("top")).select(
        "block", F.greatest(F.max("top").over(earlier), F.lit(latest).cast("long")).alias("start"))
    inside = Window.partitionBy("block").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(starts, "block").select(
        "msg_offset", "event", (F.greatest("start", F.max("event").over(inside)) - F.col("event")).alias("delay"))


def count_dropped_late(stream: DataFrame, path: str, checkpoint: str, lateness: float = 600.0, batch_size: int = 1000) -> DataFrame:
    """Per ``batch_size`` offsets, the messages more than ``lateness`` seconds behind the watermark, and their delays."""

    def write(messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        latest = spark.read.schema("latest long").parquet(f"{path}/latest/batch_id={batch_id - 1}").first()[0] if batch_id else None
        delays = cut_lineage(with_delay(messages, latest))
        late = F.when(F.col("delay") > int(lateness * 1_000_000), F.col("delay"))
        counts = delays.groupBy(F.expr(f"msg_offset div {batch_size}").alias("batch")).agg(
            F.count("*").alias("messages"), F.count(late).alias("dropped"), F.sum(late).alias("total"), F.max(late).alias("most"))
        batch_folder_writer(f"{path}/counts")(counts, batch_id)
        batch_folder_writer(f"{path}/latest")(delays.agg(F.greatest(F.max("event"), F.lit(latest).cast("long")).alias("latest")), batch_id)

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
    spark = stream.sparkSession
    parts = read_updates(spark, f"{path}/counts", spark.createDataFrame([], "batch long, messages long, dropped long, total long, most long").schema)
    # Offsets of one batch may have come in several deliveries.
    return parts.groupBy("batch").agg(
        F.sum("messages").alias("messages"), F.sum("dropped").alias("dropped"),
        (F.try_divide(F.sum("total"), F.sum("dropped")) / 1_000_000).alias("avg_delay_s"), (F.max("most") / 1_000_000).alias("max_delay_s"))


def stream_dropped_late(spark: SparkSession, tables_dir: str, lateness: float = 600.0, batch_size: int = 1000) -> DataFrame:
    """How many messages a lateness bound of ``lateness`` seconds leaves out, and how late they are, to tune that bound."""
    base = run_folder(spark, "dropped_late")
    return count_dropped_late(file_stream(spark, tables_dir, TOPIC), base, f"{base}/_checkpoint", lateness, batch_size)


STREAM_DROPPED_LATE_SQL = f"""
WITH d AS (SELECT msg_offset, epoch_us(max(event_ts) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
  - epoch_us(event_ts) AS delay FROM ({STREAM_INGEST_MESSAGES_SQL}))
SELECT msg_offset // 1000 AS batch, count(*) AS messages, count(*) FILTER (WHERE delay > 600000000) AS dropped,
  avg(delay) FILTER (WHERE delay > 600000000) / 1000000 AS avg_delay_s, max(delay) FILTER (WHERE delay > 600000000) / 1000000 AS max_delay_s
FROM d GROUP BY 1
"""
