"""Explicit schemas of the stored tables, so no job ever infers types from data."""

from __future__ import annotations

from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("region", T.StringType()),
        T.StructField("grid_code", T.StringType()),
        T.StructField("consumption", T.DoubleType()),
        T.StructField("voltage", T.DoubleType()),
        T.StructField("frequency", T.DoubleType()),
    ]
)

REGIONAL_DROPS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("region", T.StringType()),
        T.StructField("consumption", T.DoubleType()),
        T.StructField("voltage", T.DoubleType()),
    ]
)

STREAM_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("consumption", T.DoubleType()),
        T.StructField("voltage", T.DoubleType()),
    ]
)

KEYED_MESSAGES = T.StructType(
    [
        T.StructField("topic_partition", T.StringType()),
        T.StructField("partition_offset", T.LongType()),
        T.StructField(
            "value",
            T.StructType(
                [
                    T.StructField("consumption", T.DoubleType()),
                    T.StructField("ts", T.StringType()),
                ]
            ),
        ),
    ]
)

CONSUMER_OFFSETS = T.StructType(
    [
        T.StructField("consumer_group", T.StringType()),
        T.StructField("topic_partition", T.StringType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)

READING_CORRECTIONS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("consumption", T.DoubleType()),
        T.StructField("corrected_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

READING_LOADS = T.StructType(
    [
        T.StructField("load_seq", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("load_columns", T.ArrayType(T.StringType())),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("region", T.StringType()),
        T.StructField("consumption", T.DoubleType()),
        T.StructField("voltage", T.DoubleType()),
        T.StructField("frequency", T.DoubleType()),
    ]
)

GRID_REGIONS = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("capacity_mw", T.DoubleType()),
    ]
)

GRID_UNITS = T.StructType(
    [
        T.StructField("grid_key", T.LongType()),
        T.StructField("grid_code", T.StringType()),
        T.StructField("grid_type", T.StringType()),
        T.StructField("substation_name", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("commissioned_on", T.DateType()),
    ]
)

GRID_RATINGS = T.StructType([T.StructField("grid_code", T.StringType()), T.StructField("rated_kwh", T.DoubleType())])

METER_INTERVALS = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("read_at", T.TimestampNTZType()),
        T.StructField("consumption", T.DoubleType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "meter_readings": READINGS,
    "regional_drops": REGIONAL_DROPS,
    "stream_messages": STREAM_MESSAGES,
    "keyed_messages": KEYED_MESSAGES,
    "consumer_offsets": CONSUMER_OFFSETS,
    "reading_corrections": READING_CORRECTIONS,
    "reading_loads": READING_LOADS,
    "grid_regions": GRID_REGIONS,
    "grid_units": GRID_UNITS,
    "grid_ratings": GRID_RATINGS,
    "meter_intervals": METER_INTERVALS,
}

# Measured columns of a reading, checked for completeness by the standard cleaning rule.
MEASURED = ["ts", "region", "consumption", "voltage", "frequency"]
# Every column of the readings table, in table order.
READING_COLUMNS = [f.name for f in READINGS.fields]
