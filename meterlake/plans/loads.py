"""Load jobs: they write tables and return what they wrote, read back from storage.

Every write goes to a fresh run folder under the shared checkpoint folder (see
``meterlake.session``), so reruns never clobber each other and executors on every node can read
the result. Reading the written table back is also what cuts the lineage for later steps.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.functions.levels import is_peak, load_level, load_level_left_closed
from meterlake.functions.numeric import EXACT, exact, nan_to_null
from meterlake.functions.time import weekday_name
from meterlake.operators import cleaning as C
from meterlake.operators import loads as LD
from meterlake.operators import reports as R
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.reports import file_profile
from meterlake.plans.sqltext import clean_where, dec, exact_mean, level_default, level_left_closed, nn, peak
from meterlake.schemas import READINGS, READING_COLUMNS
from meterlake.session import cut_lineage, run_folder, table_folder
from meterlake.sources import files, versioned
from meterlake.sources.tables import read_table, readings

ENRICHED = ["reading_id", "ts", "region", "consumption", "voltage", "frequency", "hour", "is_peak", "load_level"]


def enrich_clean(df: DataFrame, keep_zero: bool = False) -> DataFrame:
    """The operational readings: cleaned rows with hour, peak flag and default load level."""
    return C.enrich_basic(C.clean_readings(df, keep_zero)).select(*ENRICHED)


def etl_load(spark: SparkSession, source: DataFrame, target: str, keep_zero: bool = False) -> tuple[DataFrame, int]:
    """Clean and enrich ``source``, replace the readings table at ``target``; returns (table, rows written)."""
    seen = Observation("etl")
    out = enrich_clean(source, keep_zero).observe(seen, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").parquet(target)
    written = seen.get["rows"]
    return spark.read.parquet(target), written


def etl_readings_load(spark: SparkSession, tables_dir: str, keep_zero: bool = False) -> DataFrame:
    """Read raw readings with their schema, clean, enrich and overwrite the operational table.

    The written row count (observed during the write, no extra pass) is stored beside the table.
    """
    base = run_folder(spark, "etl")
    table, written = etl_load(spark, readings(spark, tables_dir), f"{base}/readings", keep_zero)
    spark.range(1).select(F.lit(written).cast("bigint").alias("rows_written"),
                          F.localtimestamp().alias("loaded_at")).write.mode("overwrite").parquet(f"{base}/load_report")
    return table


ETL_READINGS_LOAD_SQL = f"""
SELECT reading_id, ts, region, consumption, voltage, frequency, CAST(hour(ts) AS INTEGER) AS hour,
  {peak()} AS is_peak, {level_default()} AS load_level
FROM meter_readings WHERE {clean_where()}
"""


def elt_readings_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw rows untouched, then derive the enriched table and region statistics from them."""
    base = run_folder(spark, "elt")
    readings(spark, tables_dir).write.mode("overwrite").parquet(f"{base}/raw")
    raw = spark.read.schema(READINGS).parquet(f"{base}/raw")
    x = nan_to_null("consumption")
    enriched = raw.where(x.isNotNull() & F.col("region").isNotNull()).select(
        "ts", "region", "consumption", "voltage",
        F.hour("ts").alias("hour"), F.dayofmonth("ts").alias("day"), F.month("ts").alias("month"),
        is_peak("ts").alias("is_peak"), load_level_left_closed("consumption").alias("load_level"),
    )
    enriched.write.mode("overwrite").parquet(f"{base}/enriched")
    R.region_statistics(raw).write.mode("overwrite").parquet(f"{base}/region_stats")
    return spark.read.parquet(f"{base}/enriched")


ELT_READINGS_LOAD_SQL = f"""
SELECT ts, region, consumption, voltage, CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day,
  CAST(month(ts) AS INTEGER) AS month, {peak()} AS is_peak, {level_left_closed()} AS load_level
FROM meter_readings WHERE {nn('consumption')} IS NOT NULL AND region IS NOT NULL
"""

REGION_STATISTICS_SQL = f"""
SELECT region, {exact_mean('consumption')} AS avg_kwh, max({nn('consumption')}) AS max_kwh,
  min({nn('consumption')}) AS min_kwh FROM meter_readings GROUP BY region
"""


def merge_files(drops: DataFrame) -> DataFrame:
    """Impute per-region consumption and global voltage medians, then drop rows without region.

    The voltage median is taken over every row, before rows without region are dropped.
    """
    with_voltage = C.impute_global_median(drops, "voltage")
    filled = C.impute_group_median(with_voltage, "consumption", "region").drop("filled")
    return filled.where(F.col("region").isNotNull()).select("ts", "region", "consumption", "voltage")


def merge_regional_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each file drop, merge and impute them, and export the result as headed CSV in time order."""
    base = run_folder(spark, "merge")
    drops = read_table(spark, tables_dir, "regional_drops")
    file_profile(drops).write.mode("overwrite").parquet(f"{base}/profile")
    merged = merge_files(drops).orderBy("ts")
    files.write_csv(merged, f"{base}/merged_csv")
    schema = T.StructType([READINGS["ts"], READINGS["region"], READINGS["consumption"], READINGS["voltage"]])
    return files.read_csv(spark, f"{base}/merged_csv", schema).orderBy("ts")


MERGE_REGIONAL_FILES_SQL = f"""
WITH v AS (SELECT median({nn('voltage')}) AS mv FROM regional_drops),
m AS (SELECT region, median({nn('consumption')}) AS mc FROM regional_drops WHERE region IS NOT NULL GROUP BY region)
SELECT ts, d.region, coalesce({nn('consumption')}, m.mc) AS consumption, coalesce(voltage, v.mv) AS voltage
FROM regional_drops d LEFT JOIN m ON d.region = m.region, v WHERE d.region IS NOT NULL ORDER BY ts
"""


def staged_daily_load(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Staged run: extract, validate (non-negative), enrich, load, region summary and critical digest.

    Stage counts come from ``observe`` on the writes themselves, so counting costs no extra pass.
    """
    from meterlake.plans.alerts import append_critical_digest

    base = base or run_folder(spark, "staged")
    raw = readings(spark, tables_dir)
    checks = C.cleaning_counts(raw, READING_COLUMNS)
    checks.write.mode("overwrite").parquet(f"{base}/validation_counts")
    valid = C.with_minmax(C.clean_readings(raw, keep_zero=True), "consumption_norm")
    enriched = valid.select(
        "reading_id", "ts", "region", "consumption", F.hour("ts").alias("hour"),
        weekday_name("ts").alias("weekday"), is_peak("ts").alias("is_peak"),
        load_level("consumption").alias("load_level"), "consumption_norm",
    )
    loaded = Observation("loaded")
    enriched.observe(loaded, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{base}/enriched")
    table = spark.read.parquet(f"{base}/enriched")
    R.region_summary(table).write.mode("overwrite").parquet(f"{base}/region_summary")
    critical = append_critical_digest(spark, table.where(F.col("consumption") > 400), f"{base}/alert_log")
    counts = checks.select(F.col("input_rows").alias("extracted")).withColumns(
        {"loaded": F.lit(loaded.get["rows"]), "critical": F.lit(critical.count())}
    )
    counts.write.mode("overwrite").parquet(f"{base}/stage_counts")
    return table


STAGED_DAILY_LOAD_SQL = f"""
WITH c AS (SELECT * FROM meter_readings WHERE {clean_where(True)}),
s AS (SELECT min(consumption) AS lo, max(consumption) AS hi FROM c)
SELECT reading_id, ts, region, consumption, CAST(hour(ts) AS INTEGER) AS hour, dayname(ts) AS weekday,
  {peak()} AS is_peak, {level_default()} AS load_level,
  CASE WHEN hi = lo THEN 0.0 ELSE (consumption - lo) / (hi - lo) END AS consumption_norm
FROM c, s
"""


def processed_readings(df: DataFrame) -> DataFrame:
    """Cleaned readings with calendar parts, load level, normalised value, z-score and anomaly flag."""
    clean = C.with_minmax_and_zscore(C.clean_readings(df), "consumption_norm", "zscore")
    out = clean.select(
        "reading_id", "ts", "region", "consumption", "voltage", "frequency",
        F.hour("ts").alias("hour"), weekday_name("ts").alias("day"), F.month("ts").alias("month"),
        is_peak("ts").alias("is_peak"), load_level("consumption").alias("load_level"),
        "consumption_norm", "zscore",
    )
    return out.withColumn("is_anomaly", F.coalesce((F.abs("zscore") > 3).cast("int"), F.lit(0)))


def full_analytics_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end run writing the operational, anomaly, region-dimension, fact and Parquet outputs.

    The processed rows are written once; every side output is derived from that stored table, so
    the statistics and enrichment are computed a single time.
    """
    from meterlake.operators.warehouse import derive_region_dimension, stamp_region_key

    base = run_folder(spark, "full_run")
    processed_readings(readings(spark, tables_dir)).write.mode("overwrite").parquet(f"{base}/operational")
    table = spark.read.parquet(f"{base}/operational")
    table.where(F.col("is_anomaly") == 1).select("ts", "region", "consumption", "zscore").write.mode(
        "overwrite").parquet(f"{base}/anomalies")
    dim = derive_region_dimension(table)
    dim.write.mode("overwrite").parquet(f"{base}/dim_region")
    dim = spark.read.parquet(f"{base}/dim_region")
    stamp_region_key(table, dim).select("reading_id", "ts", "region_key", "consumption").write.mode(
        "overwrite").parquet(f"{base}/fact")
    table.write.mode("overwrite").parquet(f"{base}/processed_copy")
    return table


FULL_ANALYTICS_RUN_SQL = f"""
WITH c AS (SELECT * FROM meter_readings WHERE {clean_where()}),
s AS (SELECT min(consumption) AS lo, max(consumption) AS hi, avg(consumption) AS m, stddev_samp(consumption) AS sd FROM c),
p AS (SELECT reading_id, ts, region, consumption, voltage, frequency, CAST(hour(ts) AS INTEGER) AS hour,
  dayname(ts) AS day, CAST(month(ts) AS INTEGER) AS month, {peak()} AS is_peak, {level_default()} AS load_level,
  CASE WHEN hi = lo THEN 0.0 ELSE (consumption - lo) / (hi - lo) END AS consumption_norm,
  CASE WHEN sd = 0 THEN 0.0 ELSE (consumption - m) / sd END AS zscore FROM c, s)
SELECT *, CAST(CASE WHEN abs(zscore) > 3 THEN 1 ELSE 0 END AS INTEGER) AS is_anomaly FROM p
"""


def finite_consumption() -> Column:
    """The readings table's constraint: infinite values would spoil every sum."""
    return F.abs("consumption") < float("inf")


def audited_batch_ingest(spark: SparkSession, tables_dir: str, size: int = 20, accept: Column | None = None,
                         table: str | None = None) -> DataFrame:
    """Ingest readings in numbered batches, load clean rows and keep an audit row per batch.

    A batch with a clean row that breaks ``accept``, the table's constraint, is refused as a whole. Rows, audit log and run
    totals are appended to the lasting ``table`` in this order; :func:`versioned.complete_runs` reads only runs that
    have their totals, so an interrupted run is simply run again. Returns this run's audit rows.
    """
    table, run_id = table or table_folder(spark, "ingested_readings"), uuid.uuid4().hex
    rows, log = LD.audit_batches(readings(spark, tables_dir), size, accept=finite_consumption() if accept is None else accept)
    run = F.lit(run_id).alias("run_id")
    rows.select("ts", "region", "consumption", run).write.mode("append").parquet(f"{table}/rows")
    log.select("*", F.localtimestamp().alias("loaded_at"), run).write.mode("append").parquet(f"{table}/audit_log")
    audit = spark.read.parquet(f"{table}/audit_log").where(F.col("run_id") == run_id)
    audit.agg(
        F.count(F.lit(1)).alias("total_batches"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).alias("rows_loaded"),
        F.count_if(F.col("status") == "FAILED").alias("failed_batches"),
        F.lit(run_id).alias("run_id"),
    ).write.mode("append").parquet(f"{table}/runs")
    return audit.select("batch_num", "rows_loaded", "status")


AUDITED_BATCH_INGEST_SQL = f"""
SELECT CAST(batch_num AS BIGINT) AS batch_num, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS rows_loaded,
  'SUCCESS' AS status FROM (
  SELECT (row_number() OVER (ORDER BY reading_id) - 1) // 20 + 1 AS batch_num, ({clean_where()}) AS ok
  FROM meter_readings) GROUP BY batch_num
"""


def versioned_load_commit(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store each incoming load as the next version and record it; returns the stored rows."""
    store = store or run_folder(spark, "versioned_store")
    versioned.commit_loads(spark, read_table(spark, tables_dir, "reading_loads"), store)
    return versioned.stored_rows(spark, store)


VERSIONED_LOAD_COMMIT_SQL = """
SELECT CAST(dense_rank() OVER (ORDER BY load_seq) - 1 AS BIGINT) AS version, load_seq, ts, region, consumption,
  CASE WHEN list_contains(load_columns, 'voltage') THEN voltage END AS voltage,
  CASE WHEN list_contains(load_columns, 'frequency') THEN frequency END AS frequency
FROM reading_loads
"""


def read_as_of_version(spark: SparkSession, tables_dir: str, version: int | None = None) -> DataFrame:
    """The versioned store as it stood after ``version`` (latest when None)."""
    store = run_folder(spark, "versioned_store")
    versioned.commit_loads(spark, read_table(spark, tables_dir, "reading_loads"), store)
    return versioned.read_as_of(spark, store, version)


READ_AS_OF_VERSION_SQL = """
SELECT ts, region, consumption,
  CASE WHEN list_contains(load_columns, 'voltage') THEN voltage END AS voltage,
  CASE WHEN list_contains(load_columns, 'frequency') THEN frequency END AS frequency
FROM reading_loads
"""


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded loads of the versioned store in version order."""
    store = run_folder(spark, "versioned_store")
    versioned.commit_loads(spark, read_table(spark, tables_dir, "reading_loads"), store)
    return versioned.load_history(spark, store)


LOAD_HISTORY_SQL = """
SELECT CAST(dense_rank() OVER (ORDER BY load_seq) - 1 AS BIGINT) AS version, operation, num_records, description FROM (
  SELECT load_seq, first(operation) AS operation, CAST(count(*) AS BIGINT) AS num_records,
    first(description) FILTER (WHERE description IS NOT NULL) AS description
  FROM reading_loads GROUP BY load_seq) ORDER BY version
"""


APPENDED_READINGS = ("load_seq long, reading_id long, ts timestamp_ntz, region string, consumption double, voltage double, "
                     "frequency double, inserted_at timestamp_ntz, run_id string")


def append_with_defaults(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Append incoming loads to the readings table with next ids and defaults; quarantine the rest.

    ``table`` is the lasting part of the readings that grows with each run, by default one for each ``tables_dir``. A load
    that it already has is not appended again, so the job can be repeated, also after it was interrupted.
    Returns the accepted rows of all incoming loads.
    """
    table, run_id = table or table_folder(spark, f"appended_readings/{zlib.crc32(tables_dir.encode())}"), uuid.uuid4().hex
    incoming = read_table(spark, tables_dir, "reading_loads")
    ledger = versioned.complete_runs(spark, table, "runs", "load_seq long, run_id string").select("load_seq")
    fresh = incoming.join(broadcast_if_small(ledger), "load_seq", "left_anti")
    earlier = versioned.complete_runs(spark, table, "rows", APPENDED_READINGS)
    ids = readings(spark, tables_dir).select("reading_id").unionByName(earlier.select("reading_id"))
    accepted, rejected = LD.append_with_defaults(ids, fresh, carry=["load_seq"])
    run = F.lit(run_id).alias("run_id")
    accepted.select("*", run).write.mode("append").parquet(f"{table}/rows")
    rejected.select("*", run).write.mode("append").parquet(f"{table}/quarantine")
    fresh.select("load_seq", run).distinct().write.mode("append").parquet(f"{table}/runs")
    stored = versioned.complete_runs(spark, table, "rows", APPENDED_READINGS)
    given = broadcast_if_small(incoming.select("load_seq").distinct())
    return stored.join(given, "load_seq", "left_semi").drop("load_seq", "run_id")


DAILY_CHANGES = ("load_seq long, region string, day date, readings_added long, kwh_added decimal(38,18), total_before decimal(38,18), "
                 "total_after decimal(38,18), run_id string")


def update_daily_totals(loads: DataFrame, table: str) -> DataFrame:
    """Add those of ``loads`` that ``table`` does not have yet to its daily totals per region; returns all its changes.

    Loads are applied by rising number. Changes, totals and applied loads are appended in this order, and only runs
    with the last are read, so a run that was interrupted is simply run again. Sums are exact, so they do not depend
    on how the loads are dealt out to runs.
    """
    spark, run_id = loads.sparkSession, uuid.uuid4().hex
    run = F.lit(run_id).alias("run_id")
    applied = versioned.complete_runs(spark, table, "runs", "load_seq long, run_id string").select("load_seq")
    fresh = loads.join(broadcast_if_small(applied), "load_seq", "left_anti")
    counted = fresh.where("region is not null and consumption > 0 and not isnan(consumption)")
    added = counted.groupBy("load_seq", "region", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("readings_added"), F.sum(exact("consumption")).alias("kwh_added"))
    upto = F.sum("kwh_added").over(Window.partitionBy("region", "day").orderBy("load_seq").rowsBetween(Window.unboundedPreceding, -1))
    changes = added.join(daily_totals(spark, table), ["region", "day"], "left").withColumn("upto", upto).select(
        "load_seq", "region", "day", "readings_added", "kwh_added",
        F.when(F.col("total_kwh").isNotNull() | F.col("upto").isNotNull(),
               F.coalesce("total_kwh", F.lit(0)) + F.coalesce("upto", F.lit(0))).cast(EXACT).alias("total_before"))
    changes = cut_lineage(changes.withColumn("total_after", (F.coalesce("total_before", F.lit(0)) + F.col("kwh_added")).cast(EXACT)))
    changes.select("*", run).write.mode("append").parquet(f"{table}/changes")
    changes.groupBy("region", "day").agg(F.sum("kwh_added").alias("kwh")).select("*", run).write.mode("append").parquet(f"{table}/totals")
    fresh.select("load_seq", run).distinct().write.mode("append").parquet(f"{table}/runs")
    return versioned.complete_runs(spark, table, "changes", DAILY_CHANGES).drop("run_id")


def daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current ``total_kwh`` per region and day; each run has stored what it added."""
    parts = versioned.complete_runs(spark, table, "totals", "region string, day date, kwh decimal(38,18), run_id string")
    return parts.groupBy("region", "day").agg(F.sum("kwh").alias("total_kwh"))


def daily_totals_update(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Keep each region's daily totals current as loads arrive, and list what every load changed.

    ``table`` lasts from run to run, by default one for each ``tables_dir``. Returns the changes of all incoming loads.
    """
    table = table or table_folder(spark, f"daily_totals/{zlib.crc32(tables_dir.encode())}")
    incoming = read_table(spark, tables_dir, "reading_loads")
    changes = update_daily_totals(incoming.select("load_seq", "ts", "region", "consumption"), table)
    given = broadcast_if_small(incoming.select("load_seq").distinct())
    return changes.join(given, "load_seq", "left_semi").select(
        "load_seq", "region", "day", "readings_added", *[F.col(c).cast("double").alias(c) for c in ("kwh_added", "total_before", "total_after")])


DAILY_TOTALS_UPDATE_SQL = f"""
WITH a AS (SELECT load_seq, region, CAST(ts AS DATE) AS day, count(*) AS readings_added, sum({dec('consumption')}) AS kwh
  FROM reading_loads WHERE region IS NOT NULL AND {nn('consumption')} > 0 GROUP BY ALL)
SELECT load_seq, region, day, readings_added, CAST(kwh AS DOUBLE) AS kwh_added,
  CAST(sum(kwh) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DOUBLE) AS total_before, CAST(sum(kwh) OVER w AS DOUBLE) AS total_after
FROM a WINDOW w AS (PARTITION BY region, day ORDER BY load_seq)
"""


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply keyed consumption corrections and write the corrected table to a new location."""
    base = run_folder(spark, "corrections")
    out, unmatched = LD.apply_corrections(readings(spark, tables_dir),
                                         read_table(spark, tables_dir, "reading_corrections"))
    out.write.mode("overwrite").parquet(f"{base}/corrected")
    unmatched.write.mode("overwrite").parquet(f"{base}/unmatched_corrections")
    return spark.read.parquet(f"{base}/corrected")


APPLY_CORRECTIONS_SQL = """
WITH w AS (SELECT reading_id, arg_max(consumption, (corrected_at, consumption)) AS c
           FROM reading_corrections WHERE consumption IS NOT NULL AND NOT isnan(consumption) GROUP BY reading_id)
SELECT m.reading_id, ts, region, grid_code, coalesce(w.c, m.consumption) AS consumption, voltage, frequency,
  CAST(CASE WHEN w.c IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS corrected
FROM meter_readings m LEFT JOIN w ON m.reading_id = w.reading_id
"""


def region_partitioned_write(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the readings partitioned by region and read the whole dataset back."""
    path = path or run_folder(spark, "by_region")
    files.write_partitioned(readings(spark, tables_dir), path)
    return files.read_partitioned(spark, path, READINGS, READING_COLUMNS)


REGION_PARTITIONED_WRITE_SQL = """
SELECT reading_id, ts, CASE WHEN region = '' THEN NULL ELSE region END AS region, grid_code, consumption, voltage,
  frequency FROM meter_readings
"""


def region_partition_scan(spark: SparkSession, tables_dir: str, region: str = "North") -> DataFrame:
    """Read one region's partition of the region-partitioned dataset (only that folder is listed)."""
    path = run_folder(spark, "by_region")
    files.write_partitioned(readings(spark, tables_dir), path)
    return files.read_partitioned(spark, path, READINGS, READING_COLUMNS).where(F.col("region") == F.lit(region))


REGION_PARTITION_SCAN_SQL = "SELECT * FROM meter_readings WHERE region = 'North'"


def csv_export_and_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export readings to headed CSV and read them back with the declared schema."""
    path = run_folder(spark, "csv_export")
    files.write_csv(readings(spark, tables_dir), path)
    return files.read_csv(spark, path, READINGS)


CSV_EXPORT_AND_SCAN_SQL = f"""
SELECT reading_id, ts, CASE WHEN region = '' THEN NULL ELSE region END AS region,
  CASE WHEN grid_code = '' THEN NULL ELSE grid_code END AS grid_code,
  {nn('consumption')} AS consumption, {nn('voltage')} AS voltage, {nn('frequency')} AS frequency FROM meter_readings
"""


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched readings as Parquet and read them back unchanged."""
    path = run_folder(spark, "parquet_copy")
    enrich_clean(readings(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# The round trip returns exactly the operational rows.
PARQUET_ROUNDTRIP_SQL = ETL_READINGS_LOAD_SQL


def table_overwrite_count(spark: SparkSession, tables_dir: str, table: str = "readings_clean") -> DataFrame:
    """Replace a catalog table with the cleaned readings; one row with the re-read count."""
    clean = C.clean_readings(readings(spark, tables_dir)).select(
        "reading_id", "ts", "region", "consumption", "voltage", "frequency")
    n = files.overwrite_table(clean, table, run_folder(spark, "catalog_" + table))
    return spark.range(1).select(F.lit(n).cast("bigint").alias("rows"))


TABLE_OVERWRITE_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS rows FROM meter_readings WHERE {clean_where()}"


def create_table_if_absent(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Materialise region statistics as ``table`` unless it already exists; returns the table."""
    name = table or f"region_statistics_{uuid.uuid4().hex[:12]}"
    stats = R.region_statistics(readings(spark, tables_dir)).select("region", "avg_kwh", "max_kwh", "min_kwh")
    return files.create_table_if_absent(stats, name, run_folder(spark, "catalog_" + name))


CREATE_TABLE_IF_ABSENT_SQL = REGION_STATISTICS_SQL


# The report API's parameterised query; values are bound, never spliced into the text.
READINGS_ABOVE_SQL = (
    "SELECT reading_id, ts, region, consumption FROM {view} "
    "WHERE region = :region AND consumption > :threshold AND NOT isnan(consumption)"
)


def parameterized_sql_query(spark: SparkSession, tables_dir: str, region: str = "North",
                            threshold: float = 300.0, view: str = "meter_readings") -> DataFrame:
    """Run the report API's query with bound parameters over the readings registered as a view."""
    readings(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(READINGS_ABOVE_SQL.format(view=view), args={"region": region, "threshold": threshold})


PARAMETERIZED_SQL_QUERY_SQL = f"""
SELECT reading_id, ts, region, consumption FROM meter_readings WHERE region = 'North' AND {nn('consumption')} > 300
"""

