"""Loading readings into an existing table: defaults, corrections, audited batches, alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.cleaning import is_clean, is_missing
from meterlake.functions.numeric import above
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.ordering import with_id_position, with_position
from meterlake.session import cut_lineage

# Values an omitted column takes when rows are appended to the readings table.
COLUMN_DEFAULTS = {"voltage": 230.0, "frequency": 50.0}
REQUIRED = ["ts", "region", "consumption"]


def with_defaults(incoming: DataFrame, carried: str = "load_columns") -> DataFrame:
    """Fill columns a row's load did not carry with their defaults; a carried null stays null."""
    return incoming.withColumns(
        {
            c: F.when(F.array_contains(F.col(carried), c), F.col(c)).otherwise(F.lit(v))
            for c, v in COLUMN_DEFAULTS.items()
        }
    )


def missing_required(df: DataFrame, required: list[str] = REQUIRED) -> Column:
    """Names of the required columns a row lacks (NaN counted as missing), as an array."""
    return F.array_compact(F.array(*[F.when(is_missing(df, c), F.lit(c)) for c in required]))


def append_with_defaults(
    target: DataFrame,
    incoming: DataFrame,
    order: list[str] | None = None,
    key: str = "reading_id",
    carry: list[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Accepted rows with the columns ``carry``, the next ids and defaults, and rejected rows with their reason.

    Ids continue after the target's largest id, in ``order`` (nulls first). The numbering uses the
    distributed position recipe, so no single task sees every incoming row.
    """
    order = order or ["load_seq", "ts", "region", "consumption", "voltage", "frequency"]
    filled = with_defaults(incoming)
    checked = filled.withColumn("_missing", missing_required(filled))
    accepted = checked.where(F.size("_missing") == 0).drop("_missing")
    rejected = checked.where(F.size("_missing") > 0).withColumn(
        "reason", F.concat(F.lit("missing required: "), F.array_join("_missing", ", "))
    ).drop("_missing")
    top = F.coalesce(target.select(F.max(key)).scalar(), F.lit(0))
    positioned = with_position(accepted, [F.col(c).asc_nulls_first() for c in order], "_pos")
    out = positioned.select(
        *carry, (top + F.col("_pos")).cast("bigint").alias(key),
        "ts", "region", "consumption", "voltage", "frequency",
        F.localtimestamp().alias("inserted_at"),
    )
    return out, rejected


def winning_corrections(corrections: DataFrame, key: str = "reading_id") -> DataFrame:
    """Per key, the correction with the latest time; on a tie the larger value. Null values ignored.

    ``max`` of a (time, value) struct is a map-side-combinable aggregate: each partition keeps one
    candidate per key before the shuffle.
    """
    valid = corrections.where(F.col("consumption").isNotNull() & ~F.isnan("consumption"))
    best = valid.groupBy(key).agg(F.max(F.struct("corrected_at", "consumption")).alias("_w"))
    return best.select(key, F.col("_w.consumption").alias("_corrected"))


def apply_corrections(readings: DataFrame, corrections: DataFrame, key: str = "reading_id") -> tuple[DataFrame, DataFrame]:
    """Readings with winning corrections applied (``corrected`` flag), and corrections matching no reading."""
    win = broadcast_if_small(cut_lineage(winning_corrections(corrections, key)))
    joined = readings.join(win, key, "left")
    out = joined.select(
        *[
            F.coalesce(F.col("_corrected"), F.col(c)).alias(c) if c == "consumption" else F.col(c)
            for c in readings.columns
        ],
        F.col("_corrected").isNotNull().cast("int").alias("corrected"),
    )
    # The corrected ids go to the readings, not the readings' ids to the corrections.
    named = broadcast_if_small(corrections.select(key).distinct())
    matched = readings.select(key).join(named, key, "left_semi").distinct()
    return out, corrections.join(matched, key, "left_anti")


def number_batches(df: DataFrame, size: int = 20, order: str = "reading_id") -> DataFrame:
    """Number rows 1.. in ``order`` and cut them into batches of ``size``."""
    positioned = with_id_position(df, order, "_n")
    return positioned.withColumn("batch_num", F.floor((F.col("_n") - 1) / size).cast("bigint") + 1)


def audit_batches(
    df: DataFrame,
    size: int = 20,
    order: str = "reading_id",
    accept: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split readings into numbered batches, clean each, and decide each batch's outcome.

    ``accept`` is the target's row constraint; a batch holding any clean row that breaks it is
    refused as a whole (``FAILED``, 0 rows), like a rolled-back transaction. Rows removed by
    cleaning are not failures. Returns (rows to load with their batch, one log row per batch).
    """
    batched = number_batches(df, size, order)
    constraint = accept if accept is not None else F.lit(True)
    marked = batched.withColumn("_clean", is_clean(batched)).withColumn(
        "_refused", F.col("_clean") & ~F.coalesce(constraint, F.lit(False))
    )
    marked = cut_lineage(marked)  # rows and log both follow from it
    log = marked.groupBy("batch_num").agg(
        F.count_if("_clean").alias("_loaded"), F.max(F.col("_refused").cast("int")).alias("_failed")
    )
    log = log.select(
        "batch_num",
        F.when(F.col("_failed") == 1, F.lit(0)).otherwise(F.col("_loaded")).cast("bigint").alias("rows_loaded"),
        F.when(F.col("_failed") == 1, F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status"),
    )
    ok = log.where(F.col("status") == "SUCCESS").select("batch_num")
    rows = marked.where("_clean").join(ok, "batch_num", "left_semi").drop("_n", "_clean", "_refused")
    return rows, log


def high_load_alerts(df: DataFrame, threshold: float = 480.0, key: str = "region") -> DataFrame:
    """One HIGH_LOAD alert per distinct region value with a reading above ``threshold``."""
    regions = df.where(above("consumption", threshold)).select(key).distinct()
    return regions.select(
        F.col(key).alias("region"),
        F.lit("HIGH_LOAD").alias("alert_type"),
        F.concat(F.lit("Critical consumption detected in "), F.col(key), F.lit(" region")).alias("alert_msg"),
    )


def dense_version(loads: DataFrame, seq: str = "load_seq", start: Column | int = 0) -> DataFrame:
    """Map each distinct load number, ascending, to version start, start + 1, ...

    The window runs over the distinct load numbers only (one row per load, never per reading).
    """
    distinct = loads.select(seq).distinct()
    return distinct.select(seq, (F.row_number().over(Window.orderBy(seq)) - 1 + start).cast("bigint").alias("version"))
