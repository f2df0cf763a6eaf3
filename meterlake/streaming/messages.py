"""Streaming jobs over the reading topic (``stream_messages``).

Exactly-once output comes from Spark's checkpointed sources and sinks: the file sink records each
committed micro-batch in its log, and ``foreachBatch`` sinks overwrite one folder per batch id, so
a batch replayed after a failure rewrites the same folder instead of adding rows twice.
Open count windows, region counters and alerted regions are read from what the earlier micro-batches wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.functions.numeric import exact, nan_to_null
from meterlake.functions.time import parse_message_time
from meterlake.session import cut_lineage, path_exists, run_folder
from meterlake.streaming.sources import (
    batch_folder_writer,
    file_stream,
    read_sink,
    read_updates,
    run_available,
    topic_rows,
)

TOPIC = "stream_messages"


def parsed_messages(stream: DataFrame) -> DataFrame:
    """msg_offset, event time parsed from the producer text (null when not a time), payload."""
    return stream.select(
        "msg_offset", parse_message_time("msg_time").alias("event_ts"), "region", "consumption", "voltage"
    )


# ---------------------------------------------------------------- ingest


def ingest_messages(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    pattern: str | None = None, max_files: int | None = None) -> dict:
    """Append parsed messages to the ``sink`` table; a restart resumes after the last committed batch.

    ``produced`` is the number of messages that the topic holds.
    """
    stream = parsed_messages(file_stream(spark, source, TOPIC, pattern, max_files))
    run_available(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return {"produced": topic_rows(spark, source, TOPIC, pattern)}


def ingest_report(table: DataFrame, produced: int) -> DataFrame:
    """Produced and consumed counts and the last three messages by offset, as one row."""
    last3 = table.orderBy(F.col("msg_offset").desc()).limit(3)
    return table.agg(F.count(F.lit(1)).alias("consumed")).select(
        F.lit(produced).cast("bigint").alias("produced"),
        "consumed",
        last3.select(F.sort_array(F.collect_list(F.struct(*table.columns)))).scalar().alias("last_three"),
    )


def stream_ingest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the reading topic as a stream and return the parsed messages appended to the table."""
    base = run_folder(spark, "stream_ingest")
    info = ingest_messages(spark, tables_dir, f"{base}/messages", f"{base}/_checkpoint")
    table = read_sink(spark, f"{base}/messages", parsed_messages(file_stream(spark, tables_dir, TOPIC)).schema)
    ingest_report(table, info["produced"]).write.mode("overwrite").parquet(f"{base}/report")
    return table


STREAM_INGEST_MESSAGES_SQL = r"""
SELECT msg_offset,
  CASE WHEN regexp_full_match(msg_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
       THEN try_strptime(replace(msg_time, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS event_ts,
  region, consumption, voltage
FROM stream_messages
"""


# ---------------------------------------------------------------- per-region sequence

# Offsets whose messages of one region are numbered together.
SEQUENCE_BLOCK = 1 << 16


def numbered_regions(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number each region's messages on from ``before`` (``region, seen``) in offset order; returns the numbered
    messages and the new counters.

    A region's messages are cut into blocks of offsets: counts per block give each block's first number, and
    only the messages of one block are sorted together, so a hot region spreads over many tasks.
    """
    rows = batch.where(F.col("region").isNotNull()).select("msg_offset", "region", "consumption").withColumn(
        "_blk", F.floor(F.col("msg_offset") / SEQUENCE_BLOCK))
    counts = rows.groupBy("region", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("region").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.join(before, "region", "left").select(
        "region", "_blk",
        (F.coalesce("seen", F.lit(0)) + F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_start"))
    inside = Window.partitionBy("region", "_blk").orderBy("msg_offset")
    numbered = rows.join(starts, ["region", "_blk"]).select(
        "msg_offset", "region", (F.col("_start") + F.row_number().over(inside) - 1).alias("seq"), "consumption")
    counters = before.unionByName(counts.select("region", F.col("_n").alias("seen"))).groupBy("region").agg(
        F.sum("seen").alias("seen"))
    return numbered, counters


def region_sequence(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Number each region's messages 0, 1, ... in offset order and write them to ``path``, also across restarts.

    Every micro-batch starts from the counters that the one before it stored and writes its rows and counters
    to folders of its own, so a replayed batch gives the same numbers again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.createDataFrame([], "region string, seen long")
        if batch_id:
            before = spark.read.parquet(f"{path}/counters/{batch_id - 1}")
        numbered, counters = numbered_regions(batch, before)
        batch_folder_writer(f"{path}/rows")(numbered, batch_id)
        counters.write.mode("overwrite").parquet(f"{path}/counters/{batch_id}")

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
    schema = T.StructType().add("msg_offset", "long").add("region", "string").add("seq", "long").add("consumption", "double")
    return read_updates(stream.sparkSession, f"{path}/rows", schema).drop("batch_id")


def stream_region_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-region message numbers from 0, as a stream whose counters survive restarts."""
    base = run_folder(spark, "stream_sequence")
    return region_sequence(file_stream(spark, tables_dir, TOPIC), f"{base}/sequence", f"{base}/_checkpoint")


STREAM_REGION_SEQUENCE_SQL = """
SELECT msg_offset, region, CAST(row_number() OVER (PARTITION BY region ORDER BY msg_offset) - 1 AS BIGINT) AS seq,
  consumption FROM stream_messages WHERE region IS NOT NULL
"""


# ---------------------------------------------------------------- count windows

COUNT_WINDOW = "batch long, window_size int, avg_kwh double, max_kwh double, alert_count long"


def _window_parts(messages: DataFrame, size: int, threshold: float) -> DataFrame:
    x = nan_to_null("consumption")
    return messages.groupBy(F.floor(F.col("msg_offset") / size).cast("long").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count(x).alias("valued"), F.sum(exact(x)).cast("decimal(38,18)").alias("total"),
        F.max(x).alias("max_kwh"), F.count_if(x > threshold).alias("alert_count"))


def count_windows(stream: DataFrame, path: str, checkpoint: str, size: int = 5, threshold: float = 400.0, form: str = "parquet") -> DataFrame:
    """Tumbling windows of ``size`` consecutive offsets, written to ``path`` once all their offsets arrived.

    A micro-batch adds its messages to the windows that the one before it left open, and stores those that still wait
    for offsets for the next. It writes folders of its own, so a replayed batch writes the same again.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = _window_parts(batch, size, threshold)
        if batch_id:
            parts = parts.unionByName(batch.sparkSession.read.schema(parts.schema).parquet(f"{path}/open/batch_id={batch_id - 1}"))
        windows = cut_lineage(parts.groupBy("w").agg(
            *[F.sum(c).alias(c) for c in ("n", "valued")], F.sum("total").cast("decimal(38,18)").alias("total"),
            F.max("max_kwh").alias("max_kwh"), F.sum("alert_count").alias("alert_count")))
        batch_folder_writer(f"{path}/open")(windows.where(F.col("n") < size), batch_id)
        mean = F.round(F.try_divide("total", "valued"), 2).cast("double")
        done = windows.where(F.col("n") >= size).select(
            (F.col("w") + 1).alias("batch"), F.lit(size).alias("window_size"), mean.alias("avg_kwh"), "max_kwh", "alert_count")
        done.write.mode("overwrite").format(form).save(f"{path}/windows/batch_id={batch_id}")

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
    if not path_exists(spark, f"{path}/windows"):
        return spark.createDataFrame([], COUNT_WINDOW)
    return spark.read.schema(COUNT_WINDOW).format(form).load(f"{path}/windows").drop("batch_id")


def stream_count_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count windows of five consecutive messages, emitted once each, also across restarts."""
    base = run_folder(spark, "stream_windows")
    return count_windows(file_stream(spark, tables_dir, TOPIC), base, f"{base}/_checkpoint")


def _exact_window_mean() -> str:
    from meterlake.plans.sqltext import exact_mean

    return exact_mean("consumption")


STREAM_COUNT_WINDOWS_SQL = f"""
SELECT CAST(msg_offset // 5 + 1 AS BIGINT) AS batch, 5 AS window_size, {_exact_window_mean()} AS avg_kwh,
  max(CASE WHEN isnan(consumption) THEN NULL ELSE consumption END) AS max_kwh,
  CAST(count(*) FILTER (WHERE consumption > 400 AND NOT isnan(consumption)) AS BIGINT) AS alert_count
FROM stream_messages GROUP BY msg_offset // 5 HAVING count(*) = 5
"""


def window_totals(windows: DataFrame) -> DataFrame:
    return windows.agg(
        F.count(F.lit(1)).alias("batches"), F.coalesce(F.sum("alert_count"), F.lit(0)).cast("bigint").alias("alerts")
    )


def stream_alert_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of emitted count windows and the sum of their alerts."""
    return window_totals(stream_count_windows(spark, tables_dir))


STREAM_ALERT_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS batches, CAST(coalesce(sum(alert_count), 0) AS BIGINT) AS alerts
FROM ({STREAM_COUNT_WINDOWS_SQL})
"""


def stream_window_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-window results appended as JSON lines to a folder, exactly once across restarts."""
    base = run_folder(spark, "stream_json")
    return count_windows(file_stream(spark, tables_dir, TOPIC), base, f"{base}/_checkpoint", form="json")


STREAM_WINDOW_JSON_SINK_SQL = STREAM_COUNT_WINDOWS_SQL


# ---------------------------------------------------------------- event-time windows

def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _as_instant(ntz: F.Column) -> F.Column:
    """A zone-less time as the instant with the same UTC wall clock (independent of session zone)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), ntz))


def _as_wall_clock(instant: F.Column) -> F.Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch()).cast("timestamp_ntz")


def tumbling_average(stream: DataFrame, width: str = "5 minutes", lateness: str = "1 day") -> DataFrame:
    """Mean consumption per region and epoch-aligned window of event time.

    The watermark trails the greatest event time by ``lateness``; windows behind it are final and
    their state is dropped, so state stays bounded while late messages within the bound still count.
    """
    parsed = parsed_messages(stream).where(
        F.col("event_ts").isNotNull() & F.col("region").isNotNull() & F.col("consumption").isNotNull()
        & ~F.isnan("consumption")
    )
    timed = parsed.withColumn("event_time", _as_instant(F.col("event_ts"))).withWatermark("event_time", lateness)
    agg = timed.groupBy(F.window("event_time", width), "region").agg(
        F.sum("consumption").alias("total"), F.count(F.lit(1)).alias("readings")
    )
    return _window_rows(agg)


def _window_rows(windows: DataFrame) -> DataFrame:
    return windows.select(
        _as_wall_clock(F.col("window.start")).alias("window_start"),
        _as_wall_clock(F.col("window.end")).alias("window_end"),
        "region", (F.col("total") / F.col("readings")).alias("avg_consumption"), "readings",
    )


def write_closed_windows(windows: DataFrame, path: str, checkpoint: str) -> None:
    """Append each window of :func:`tumbling_average` to the table at ``path`` once, when the watermark has passed it."""
    run_available(windows.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that the watermark has not passed yet, as they stand in the stream's state (it must have had a batch)."""
    state = spark.read.format("statestore").load(checkpoint)
    # Keys are window and region; the last two values are the running total and the number of readings.
    window, region = (F.col(f"key.`{c}`") for c in state.schema["key"].dataType.names)
    total, rows = (F.col(f"value.`{c}`") for c in state.schema["value"].dataType.names[-2:])
    return _window_rows(state.select(window.alias("window"), region.alias("region"), total.alias("total"), rows.alias("readings")))


def stream_tumbling_average(spark: SparkSession, tables_dir: str, lateness: str = "1 day") -> DataFrame:
    """Five-minute tumbling mean per region by event time, tolerating messages up to ``lateness`` late.

    Closed windows are written once each; those still open when the topic is drained are read from the state.
    """
    base = run_folder(spark, "stream_tumbling")
    out = tumbling_average(file_stream(spark, tables_dir, TOPIC), lateness=lateness)
    write_closed_windows(out, f"{base}/windows", f"{base}/_checkpoint")
    closed = read_sink(spark, f"{base}/windows", out.schema)
    # A topic without any file yet leaves no state.
    return closed.unionByName(open_windows(spark, f"{base}/_checkpoint")) if path_exists(spark, f"{base}/_checkpoint/state") else closed


STREAM_TUMBLING_AVERAGE_SQL = r"""
WITH p AS (SELECT region, consumption,
  CASE WHEN regexp_full_match(msg_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
       THEN try_strptime(replace(msg_time, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS t
  FROM stream_messages)
SELECT time_bucket(INTERVAL 5 MINUTE, t) AS window_start, time_bucket(INTERVAL 5 MINUTE, t) + INTERVAL 5 MINUTE AS window_end,
  region, avg(consumption) AS avg_consumption, CAST(count(*) AS BIGINT) AS readings
FROM p WHERE t IS NOT NULL AND region IS NOT NULL AND consumption IS NOT NULL AND NOT isnan(consumption)
GROUP BY 1, 2, region
"""


# ---------------------------------------------------------------- high-load alerts

def first_high_loads(messages: DataFrame, threshold: float = 480.0) -> DataFrame:
    """One alert per region with a reading above ``threshold``, at the first such offset."""
    hot = messages.where(F.col("region").isNotNull() & (F.nanvl("consumption", F.lit(None).cast("double")) > threshold))
    return hot.groupBy("region").agg(F.min("msg_offset").alias("first_offset")).select(
        "region", F.lit("HIGH_LOAD").alias("alert_type"),
        F.concat(F.lit("Critical consumption detected in "), F.col("region"), F.lit(" region")).alias("alert_msg"),
        "first_offset",
    )


def high_load_alerts(stream: DataFrame, path: str, checkpoint: str, threshold: float = 480.0) -> DataFrame:
    """Write one alert per region to ``path``, the first time a reading exceeds ``threshold``, also across restarts.

    Each micro-batch reduces its messages to one row per region and leaves out regions that an earlier batch
    has alerted.
    """
    schema = first_high_loads(stream, threshold).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = read_updates(batch.sparkSession, path, schema).where(F.col("batch_id") < batch_id)
        fresh = first_high_loads(batch, threshold).join(earlier.select("region"), "region", "left_anti")
        batch_folder_writer(path)(fresh, batch_id)

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
    return read_updates(stream.sparkSession, path, schema).drop("batch_id")


def stream_high_load_alerts(spark: SparkSession, tables_dir: str, threshold: float = 480.0) -> DataFrame:
    """High-load alerts over the reading stream, appended to the alert table once per region."""
    base = run_folder(spark, "stream_alerts")
    return high_load_alerts(file_stream(spark, tables_dir, TOPIC), f"{base}/alerts", f"{base}/_checkpoint", threshold)


STREAM_HIGH_LOAD_ALERTS_SQL = """
SELECT region, 'HIGH_LOAD' AS alert_type, 'Critical consumption detected in ' || region || ' region' AS alert_msg,
  min(msg_offset) AS first_offset
FROM stream_messages WHERE region IS NOT NULL AND consumption > 480 AND NOT isnan(consumption) GROUP BY region
"""
