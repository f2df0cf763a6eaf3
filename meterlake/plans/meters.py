"""Jobs about single grids, single customer meters and the repair of readings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.numeric import exact, exact_sum, nan_to_null
from meterlake.functions.time import hour_start
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.quality import invalid_category
from meterlake.operators.windows import BLOCK_ROWS, order_blocks
from meterlake.plans.quality import COMPARED
from meterlake.plans.sqltext import dec, exact_total, nn
from meterlake.schemas import READING_COLUMNS
from meterlake.session import cut_lineage, run_folder
from meterlake.sources.tables import read_table, readings


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def deduplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one reading, that with the smallest id, of those that agree in everything but their id.

    The readings that stay are written with ``copies``, the number of rows that each stands for, and each removed one is
    recorded with the id kept in its place.
    """
    folder = run_folder(spark, "deduplicate_readings")
    rows = readings(spark, tables_dir)
    once = rows.groupBy(*COMPARED).agg(F.min("reading_id").alias("reading_id"), F.count("*").alias("copies"))
    kept = _written(once.select(*READING_COLUMNS, "copies"), f"{folder}/readings")
    # Repeats are few as a rule. In a table of their own they have a known size, by which Spark chooses the join.
    repeated = kept.where("copies > 1").select(*[F.col(c).alias(f"_{c}") for c in COMPARED], F.col("reading_id").alias("kept_id"))
    repeated = _written(repeated, f"{folder}/groups")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in COMPARED]
    copies = rows.join(repeated, same).groupBy("reading_id", "kept_id").agg(F.count("*").alias("n"))
    # One row of the kept id stays; its other copies are removed rows as well.
    gone = copies.withColumn("n", F.expr("n - if(reading_id = kept_id, 1, 0)")).where("n > 0")
    gone.select("reading_id", "kept_id", F.explode(F.sequence(F.lit(1), "n")).alias("copy")).drop("copy").write.parquet(f"{folder}/removed")
    return kept.select(READING_COLUMNS)


DEDUPLICATE_READINGS_SQL = f"""
SELECT min(reading_id) AS reading_id, {', '.join(COMPARED)} FROM meter_readings GROUP BY {', '.join(COMPARED)}
"""


def grid_capacity_headroom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak hourly load of every grid against its rated capacity; readings outside 0 to 600 kWh are left out."""
    valid = readings(spark, tables_dir).where("grid_code is not null and consumption between 0 and 600")
    once = valid.select("reading_id", "grid_code", "ts", "consumption").dropDuplicates(["reading_id"])
    hours = once.groupBy("grid_code", hour_start("ts").alias("hour")).agg(exact_sum("consumption").alias("load"))
    peaks = hours.groupBy("grid_code").agg(F.min(F.struct((-F.col("load")).alias("below"), "hour")).alias("peak"))
    peaks = peaks.select("grid_code", (-F.col("peak.below")).alias("peak_kwh"), F.col("peak.hour").alias("peak_hour"))
    grids = read_table(spark, tables_dir, "grid_units").select("grid_code", "region_name")
    rated = grids.join(read_table(spark, tables_dir, "grid_ratings"), "grid_code", "left").join(peaks, "grid_code", "left")
    return rated.select(
        "grid_code", "region_name", "rated_kwh", "peak_kwh", "peak_hour",
        (F.col("rated_kwh") - F.col("peak_kwh")).alias("headroom_kwh"),
        (F.try_divide("peak_kwh", "rated_kwh") * 100).alias("utilization_pct"))


GRID_CAPACITY_HEADROOM_SQL = f"""
WITH once AS (SELECT DISTINCT reading_id, grid_code, ts, consumption FROM meter_readings
  WHERE {nn('consumption')} BETWEEN 0 AND 600),
hours AS (SELECT grid_code, date_trunc('hour', ts) AS hour, {exact_total('consumption')} AS load FROM once GROUP BY ALL),
peaks AS (SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY grid_code ORDER BY load DESC, hour) = 1)
SELECT u.grid_code, u.region_name, rated_kwh, load AS peak_kwh, hour AS peak_hour, rated_kwh - load AS headroom_kwh,
  load / rated_kwh * 100 AS utilization_pct
FROM grid_units u LEFT JOIN grid_ratings r ON u.grid_code = r.grid_code LEFT JOIN peaks p ON u.grid_code = p.grid_code
"""


def grid_silence_periods(spark: SparkSession, tables_dir: str, min_silence_hours: float = 6.0) -> DataFrame:
    """Times of more than ``min_silence_hours`` in which a grid sent nothing, open ones included.

    No such time fits between two readings of one block of that length, so only the first and last
    reading of each grid and block are put in order, however many readings a grid has.
    """
    least = int(min_silence_hours * 3_600_000_000)
    block = F.floor(_micros(F.col("ts")) / F.lit(least))
    ends = readings(spark, tables_dir).groupBy("grid_code", block.alias("block")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    latest = ends.agg(F.max("last").alias("latest"))
    following = F.lead("first").over(Window.partitionBy("grid_code").orderBy("block"))
    gaps = ends.where("grid_code is not null").withColumn("silent_until", following).crossJoin(F.broadcast(latest))
    silent = _micros(F.coalesce("silent_until", "latest")) - _micros(F.col("last"))
    return gaps.where(silent > least).select(
        "grid_code", F.col("last").alias("silent_from"), "silent_until", (silent / 3_600_000_000).alias("silent_hours"))


GRID_SILENCE_PERIODS_SQL = """
WITH steps AS (SELECT grid_code, ts, lead(ts) OVER (PARTITION BY grid_code ORDER BY ts) AS following,
  (SELECT max(ts) FROM meter_readings) AS latest FROM meter_readings WHERE grid_code IS NOT NULL)
SELECT grid_code, ts AS silent_from, following AS silent_until,
  (epoch_us(coalesce(following, latest)) - epoch_us(ts)) / 3600000000 AS silent_hours
FROM steps WHERE epoch_us(coalesce(following, latest)) - epoch_us(ts) > 21600000000
"""


def correction_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per correction reason: corrections, those applied, readings changed and the mean change.

    The latest correction of a reading counts; on a tie the larger value, then the first reason.
    """
    given = read_table(spark, tables_dir, "reading_corrections")
    order = [F.col("corrected_at").desc(), F.col("consumption").desc(), F.col("reason").asc_nulls_last()]
    last = given.where("consumption is not null").withColumn("place", F.row_number().over(Window.partitionBy("reading_id").orderBy(*order)))
    last = last.where("place = 1").select("reading_id", "reason", F.col("consumption").alias("corrected"))
    original = readings(spark, tables_dir).select("reading_id", "consumption")
    applied = original.join(last, "reading_id").dropDuplicates(["reading_id"])
    before = nan_to_null("consumption")
    applied = applied.select(
        "reason", F.lit(0).alias("given"), F.lit(1).alias("applied"),
        F.when(before == F.col("corrected"), 0).otherwise(1).alias("changed"),
        (exact(nan_to_null("corrected")) - exact(before)).alias("change"))
    every = given.select("reason", F.lit(1).alias("given"), F.lit(0).alias("applied"), F.lit(0).alias("changed"),
                         F.lit(None).cast(applied.schema["change"].dataType).alias("change"))
    return every.unionByName(applied).groupBy("reason").agg(
        F.sum("given").alias("corrections"), F.sum("applied").alias("applied"), F.sum("changed").alias("readings_changed"),
        F.avg("change").cast("double").alias("mean_change"))


CORRECTION_IMPACT_SQL = f"""
WITH last AS (SELECT * FROM reading_corrections WHERE consumption IS NOT NULL QUALIFY row_number() OVER (
  PARTITION BY reading_id ORDER BY corrected_at DESC, consumption DESC, reason ASC NULLS LAST) = 1),
used AS (SELECT l.reason, l.consumption AS new, {nn('r.consumption')} AS old
  FROM last l JOIN (SELECT DISTINCT reading_id, consumption FROM meter_readings) r ON l.reading_id = r.reading_id),
reasons AS (SELECT reason, count(*) AS corrections FROM reading_corrections GROUP BY reason)
SELECT s.reason, corrections, count(u.new) AS applied, count(*) FILTER (WHERE u.new IS NOT NULL AND u.new IS DISTINCT FROM u.old)
  AS readings_changed, avg(u.new - u.old) AS mean_change
FROM reasons s LEFT JOIN used u ON s.reason IS NOT DISTINCT FROM u.reason GROUP BY s.reason, corrections
"""


def _intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meter_intervals").dropDuplicates(["meter_id", "read_at"])


def meter_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical day of every customer meter: mean use per hour of day, total use and its share in hours 8 to 20."""
    rows = _intervals(spark, tables_dir).select(
        "meter_id", F.hour("read_at").alias("hour"), exact(F.expr("if(isnan(consumption) or consumption < 0, null, consumption)")).alias("x"))
    hours = [F.when(F.col("hour") == h, F.col("x")) for h in range(24)]
    total, peak = F.sum("x"), F.sum(F.when(F.col("hour").between(8, 20), F.col("x")))
    return rows.groupBy("meter_id").agg(
        F.count("x").alias("hours_measured"), total.cast("double").alias("total_kwh"),
        F.try_divide(F.when(total.isNotNull(), F.coalesce(peak, F.lit(0))).cast("double"), total.cast("double")).alias("peak_share"),
        F.array(*[F.try_divide(F.sum(x).cast("double"), F.count(x)) for x in hours]).alias("profile"))


METER_DAILY_PROFILE_SQL = f"""
WITH once AS (SELECT DISTINCT meter_id, read_at, CASE WHEN {nn('consumption')} >= 0 THEN consumption END AS x FROM meter_intervals)
SELECT meter_id, count(x) AS hours_measured, CAST(sum({dec('x')}) AS DOUBLE) AS total_kwh,
  CASE WHEN sum(x) > 0 THEN coalesce(sum(x) FILTER (WHERE hour(read_at) BETWEEN 8 AND 20), 0) / sum(x) END AS peak_share,
  [{', '.join(f"CAST(sum({dec('x')}) FILTER (WHERE hour(read_at) = {h}) AS DOUBLE) / count(x) FILTER (WHERE hour(read_at) = {h})" for h in range(24))}] AS profile
FROM once GROUP BY meter_id
"""


def meter_baseline_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Hourly values more than ``threshold`` deviations from the mean of the same meter and hour of day.

    The baselines and the flagged values are written as tables.
    """
    folder = run_folder(spark, "meter_baseline_anomalies")
    rows = _intervals(spark, tables_dir).where("consumption is not null and not isnan(consumption)").withColumn("hour", F.hour("read_at"))
    varied = F.min("consumption") < F.max("consumption")  # rounding must not give a constant meter a deviation
    baselines = _written(rows.groupBy("meter_id", "hour").agg(
        F.avg("consumption").alias("baseline_kwh"), F.when(varied, F.stddev_samp("consumption")).alias("deviation")), f"{folder}/baselines")
    scored = rows.join(baselines, ["meter_id", "hour"]).withColumn(
        "zscore", F.try_divide(F.col("consumption") - F.col("baseline_kwh"), F.col("deviation")))
    flagged = scored.where(F.abs("zscore") > threshold).select("meter_id", "read_at", "consumption", "baseline_kwh", "zscore")
    return _written(flagged, f"{folder}/anomalies")


METER_BASELINE_ANOMALIES_SQL = f"""
WITH once AS (SELECT DISTINCT meter_id, read_at, consumption FROM meter_intervals WHERE {nn('consumption')} IS NOT NULL),
scored AS (SELECT meter_id, read_at, consumption, avg(consumption) OVER w AS baseline_kwh,
  CASE WHEN min(consumption) OVER w < max(consumption) OVER w
    THEN (consumption - avg(consumption) OVER w) / stddev_samp(consumption) OVER w END AS zscore
  FROM once WINDOW w AS (PARTITION BY meter_id, hour(read_at)))
SELECT * FROM scored WHERE abs(zscore) > 3
"""


def completed_series(intervals: DataFrame) -> DataFrame:
    """``meter_id, read_at, consumption, estimated`` for every hour from a meter's first to its last row.

    A missing or invalid hour gets the median of the meter's valid values at the same hour of day, else that of all its
    valid values. A meter's hours stay together, and only valid values as the meter sent them enter a median.
    """
    valid = F.expr("if(consumption >= 0 and not isnan(consumption), consumption, null)")
    once = intervals.groupBy("meter_id", "read_at").agg(F.max(valid).alias("x")).repartition("meter_id")
    hours = once.groupBy("meter_id", F.hour("read_at").alias("hour")).agg(F.median("x").alias("typical"))
    hours = hours.groupBy("meter_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", "typical"))).alias("typical"))
    spans = once.groupBy("meter_id").agg(F.min("read_at").alias("first"), F.max("read_at").alias("last"), F.median("x").alias("usual"))
    every = spans.join(hours, "meter_id").select(
        "meter_id", "typical", "usual", F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("read_at"))
    return every.join(once, ["meter_id", "read_at"], "left").select(
        "meter_id", "read_at", F.coalesce("x", F.col("typical")[F.hour("read_at")], "usual").alias("consumption"),
        F.col("x").isNull().cast("int").alias("estimated"))


def fill_meter_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete every customer meter's hourly series, so that daily use and bills add up.

    The series is written, and a report beside it counts measured and estimated hours.
    """
    folder = run_folder(spark, "meter_series")
    series = _written(completed_series(read_table(spark, tables_dir, "meter_intervals")), f"{folder}/series")
    series.agg(F.count_if(F.col("estimated") == 0).alias("measured_hours"), F.count_if(F.col("estimated") == 1).alias("estimated_hours")).write.parquet(
        f"{folder}/report")
    return series


FILL_METER_GAPS_SQL = f"""
WITH once AS (SELECT meter_id, read_at, max(CASE WHEN {nn('consumption')} >= 0 THEN consumption END) AS x FROM meter_intervals GROUP BY ALL),
every AS (SELECT meter_id, unnest(generate_series(min(read_at), max(read_at), INTERVAL 1 HOUR)) AS read_at, median(x) AS usual FROM once GROUP BY meter_id),
hours AS (SELECT meter_id, hour(read_at) AS h, median(x) AS typical FROM once GROUP BY ALL)
SELECT e.meter_id, e.read_at, coalesce(x, typical, usual) AS consumption, CAST(x IS NULL AS INTEGER) AS estimated
FROM every e LEFT JOIN once o ON e.meter_id = o.meter_id AND e.read_at = o.read_at
LEFT JOIN hours t ON e.meter_id = t.meter_id AND hour(e.read_at) = t.h
"""


def trusted_readings(rows: DataFrame, corrections: DataFrame, grids: DataFrame) -> DataFrame:
    """One row per different reading, repaired where possible: ``corrected``, ``region_recovered``, ``repeats`` (rows that
    said the same under this or a later id) and ``reasons`` why it still cannot be used, empty for trusted ones.

    A correction may name any id of the repeats; the latest counts, on a tie the larger value. A region that is none of
    the four valid ones is that of the reading's grid.
    """
    usable = corrections.where("consumption is not null and not isnan(consumption)")
    latest = usable.groupBy("reading_id").agg(F.max(F.struct("corrected_at", "consumption")).alias("fix"))
    once = rows.join(broadcast_if_small(cut_lineage(latest)), "reading_id", "left").groupBy(*COMPARED).agg(
        F.min("reading_id").alias("reading_id"), (F.count("*") - 1).alias("repeats"), F.max("fix").alias("fix"))
    home = grids.groupBy("grid_code").agg(F.min_by("region_name", "grid_key").alias("home"))
    known = ~invalid_category(F.col("region"))
    repaired = once.join(broadcast_if_small(home), "grid_code", "left").withColumns({
        "region": F.when(known, F.col("region")).otherwise(F.col("home")),
        "region_recovered": F.when(known | invalid_category(F.col("home")), 0).otherwise(1),
        "consumption": F.coalesce("fix.consumption", "consumption"), "corrected": F.col("fix").isNotNull().cast("int")})
    reasons = F.array_compact(F.array(
        F.when(invalid_category(F.col("region")), "unknown region"),
        F.when(~F.coalesce(nan_to_null("consumption") > 0, F.lit(False)), "no positive consumption"),
        F.when(nan_to_null("voltage").isNull(), "no voltage"), F.when(nan_to_null("frequency").isNull(), "no frequency")))
    return repaired.select(*READING_COLUMNS, "corrected", "region_recovered", "repeats", reasons.alias("reasons"))


def trusted_readings_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the one readings table that all reports can share.

    Readings that cannot be used go to a quarantine table with the reasons, and a report counts trusted, quarantined and
    removed rows, which add up to the input.
    """
    folder = run_folder(spark, "trusted_readings")
    told = cut_lineage(trusted_readings(readings(spark, tables_dir), read_table(spark, tables_dir, "reading_corrections"),
                                        read_table(spark, tables_dir, "grid_units")))
    usable = F.size("reasons") == 0
    told.where(~usable).drop("repeats").write.parquet(f"{folder}/quarantine")
    told.agg(F.count_if(usable).alias("trusted"), F.count_if(~usable).alias("quarantined"),
             F.coalesce(F.sum("repeats"), F.lit(0)).alias("removed")).write.parquet(f"{folder}/report")
    return _written(told.where(usable).drop("repeats", "reasons"), f"{folder}/readings")


TRUSTED_READINGS_BUILD_SQL = f"""
WITH fixes AS (SELECT reading_id, max({{'at': corrected_at, 'x': consumption}}) AS fix FROM reading_corrections
  WHERE {nn('consumption')} IS NOT NULL GROUP BY reading_id),
once AS (SELECT min(m.reading_id) AS reading_id, {', '.join(COMPARED)}, max(fix) AS fix
  FROM meter_readings m LEFT JOIN fixes f ON m.reading_id = f.reading_id GROUP BY {', '.join(COMPARED)}),
homes AS (SELECT grid_code, arg_min(region_name, grid_key) AS home FROM grid_units GROUP BY grid_code),
r AS (SELECT reading_id, ts, CASE WHEN region IN ('North', 'South', 'East', 'West') THEN region ELSE home END AS region, o.grid_code,
  CASE WHEN fix IS NULL THEN consumption ELSE fix.x END AS consumption, voltage, frequency, CAST(fix IS NOT NULL AS INTEGER) AS corrected,
  CASE WHEN region IN ('North', 'South', 'East', 'West') THEN 0 ELSE 1 END AS region_recovered
  FROM once o LEFT JOIN homes h ON o.grid_code = h.grid_code)
SELECT * FROM r WHERE region IN ('North', 'South', 'East', 'West') AND {nn('consumption')} > 0
  AND {nn('voltage')} IS NOT NULL AND {nn('frequency')} IS NOT NULL
"""


def outside_episodes(rows: DataFrame, low: float, high: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Unbroken runs of ``voltage`` below ``low`` or above ``high`` in each grid's order of ``ts, reading_id``.

    A reading is told by how many normal ones its grid had before it: those of an episode share that number with the
    normal reading that ends it. Each day of a grid is numbered by itself, so a grid with very many readings spreads over
    many tasks. Only what begins or ends a day can belong to an episode of several days, and only that, two rows a day
    at most, is put in order over all days.
    """
    days = rows.select("reading_id", "ts", "grid_code", "voltage", F.to_date("ts").alias("day"))
    days = days.repartition(rows.count() // block_rows + 1, "grid_code", "day")
    outside = ~F.col("voltage").between(low, high)
    out = lambda c: F.when(outside, c)
    earlier = Window.partitionBy("grid_code", "day").orderBy("ts", "reading_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = days.withColumn("normal", F.coalesce(F.sum((~outside).cast("long")).over(earlier), F.lit(0))).groupBy("grid_code", "day", "normal").agg(
        F.min(out(F.struct("ts", "reading_id"))).alias("first"), F.max(F.when(~outside, F.col("ts"))).alias("restored_at"),
        F.count_if(outside).alias("readings"), F.min(out(F.col("voltage"))).alias("min_voltage"), F.max(out(F.col("voltage"))).alias("max_voltage"))
    # A day that begins with a normal reading ends the episode of the day before.
    runs = cut_lineage(runs.where("readings > 0 or normal = 0"))
    within = "normal > 0 and restored_at is not null"
    episodes = runs.where(within).drop("day", "normal").unionByName(_joined_days(runs.where(f"not ({within})"), block_rows))
    return episodes.where("readings > 0").select(
        F.col("first.reading_id").alias("first_reading_id"), "grid_code", F.col("first.ts").alias("started_at"), "restored_at", "readings",
        "min_voltage", "max_voltage")


def _joined_days(runs: DataFrame, block_rows: int) -> DataFrame:
    """``runs`` of single days, joined up to the first that has ``restored_at`` in each grid's order of ``day, normal``."""
    blocks = order_blocks(runs, ["grid_code", "day", "normal"], block_rows)
    ended = F.col("restored_at").isNotNull().cast("long")
    earlier = Window.partitionBy("grid_code").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("grid_code", "_block").agg(F.sum(ended).alias("n")).withColumn("before", F.sum("n").over(earlier))
    # Only the first grid of a block can have runs in earlier ones, so this is one row per block at most.
    starts = F.broadcast(starts.where("before > 0").select("grid_code", "_block", "before"))
    inside = Window.partitionBy("grid_code", "_block").orderBy("day", "normal").rowsBetween(Window.unboundedPreceding, -1)
    counted = blocks.withColumn("episode", F.coalesce(F.sum(ended).over(inside), F.lit(0))).join(starts, ["grid_code", "_block"], "left")
    return counted.withColumn("episode", F.col("episode") + F.coalesce("before", F.lit(0))).groupBy("grid_code", "episode").agg(
        F.min("first").alias("first"), F.max("restored_at").alias("restored_at"), F.sum("readings").alias("readings"),
        F.min("min_voltage").alias("min_voltage"), F.max("max_voltage").alias("max_voltage")).drop("episode")


def voltage_episodes(spark: SparkSession, tables_dir: str, low: float = 220.0, high: float = 240.0) -> DataFrame:
    """Every period in which a grid's voltage stayed outside the normal band, as evidence of poor supply.

    Readings that were delivered again count once; those without a grid or a voltage are left out.
    """
    known = readings(spark, tables_dir).where("grid_code is not null and voltage is not null and not isnan(voltage)")
    once = known.groupBy(*COMPARED).agg(F.min("reading_id").alias("reading_id"))
    return outside_episodes(cut_lineage(once.select("reading_id", "ts", "grid_code", "voltage")), low, high)


VOLTAGE_EPISODES_SQL = f"""
WITH once AS ({DEDUPLICATE_READINGS_SQL}),
r AS (SELECT reading_id, ts, grid_code, voltage, voltage < 220 OR voltage > 240 AS outside, lead(ts) OVER w AS following,
  row_number() OVER w AS place FROM once WHERE grid_code IS NOT NULL AND {nn('voltage')} IS NOT NULL WINDOW w AS (PARTITION BY grid_code ORDER BY ts, reading_id)),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY grid_code ORDER BY place) AS run FROM r WHERE outside)
SELECT arg_min(reading_id, place) AS first_reading_id, grid_code, min(ts) AS started_at, arg_max({{'t': following}}, place).t AS restored_at,
  count(*) AS readings, min(voltage) AS min_voltage, max(voltage) AS max_voltage
FROM runs GROUP BY grid_code, run
"""


def meter_level_shifts(spark: SparkSession, tables_dir: str, min_values: int = 18, min_days: int = 7) -> DataFrame:
    """The day on which a customer meter's use changed for good, as after tampering, a defect or a new heating system.

    Each day is reduced to its median. Of all days that leave ``min_days`` on both sides, the one is taken that splits
    the days into the two most even parts; how much of the variation the step explains tells real shifts from noise.
    """
    valid = _intervals(spark, tables_dir).where("consumption >= 0 and not isnan(consumption)")
    days = valid.groupBy("meter_id", F.to_date("read_at").alias("day")).agg(F.median("consumption").alias("level"), F.count("*").alias("n"))
    days = days.where(F.col("n") >= min_values).select("meter_id", "day", "level", exact("level").alias("x"))
    meter = Window.partitionBy("meter_id")
    earlier = meter.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = meter.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    mean = lambda w: (F.sum("x").over(w).cast("double") / F.count("x").over(w))
    splits = days.select(
        "meter_id", F.col("day").alias("shifted_on"), "level", F.count("x").over(earlier).alias("before"), F.count("x").over(later).alias("after"),
        mean(earlier).alias("level_before"), mean(later).alias("level_after"), mean(meter).alias("usual"),
        (F.min("level").over(meter) < F.max("level").over(meter)).alias("varied"))
    # What a split takes from the squared differences; the rest is left within the two parts.
    step = F.col("level_before") - F.col("level_after")
    splits = splits.withColumns({
        "gain": F.col("before") * F.col("after") / (F.col("before") + F.col("after")) * step * step,
        "spread": F.sum((F.col("level") - F.col("usual")) * (F.col("level") - F.col("usual"))).over(meter)})
    possible = splits.where(F.col("varied") & (F.col("before") >= min_days) & (F.col("after") >= min_days))
    # Equal gains may differ in their last digits.
    best = possible.groupBy("meter_id").agg(F.min_by(
        F.struct("shifted_on", "level_before", "level_after", (F.col("gain") / F.col("spread")).alias("explained")),
        F.struct(-F.round(F.col("gain") / F.col("spread"), 12), "shifted_on")).alias("best"))
    return best.select("meter_id", "best.*")


METER_LEVEL_SHIFTS_SQL = f"""
WITH once AS (SELECT DISTINCT meter_id, read_at, consumption FROM meter_intervals WHERE {nn('consumption')} >= 0),
days AS (SELECT meter_id, CAST(read_at AS DATE) AS day, median(consumption) AS level FROM once GROUP BY ALL HAVING count(*) >= 18),
splits AS (SELECT a.meter_id, a.day AS shifted_on, avg(b.level) FILTER (WHERE b.day < a.day) AS level_before,
  avg(b.level) FILTER (WHERE b.day >= a.day) AS level_after, var_pop(b.level) * count(*) AS whole,
  var_pop(b.level) FILTER (WHERE b.day < a.day) * count(*) FILTER (WHERE b.day < a.day)
    + var_pop(b.level) FILTER (WHERE b.day >= a.day) * count(*) FILTER (WHERE b.day >= a.day) AS parts
  FROM days a JOIN days b ON a.meter_id = b.meter_id GROUP BY a.meter_id, a.day
  HAVING count(*) FILTER (WHERE b.day < a.day) >= 7 AND count(*) FILTER (WHERE b.day >= a.day) >= 7 AND min(b.level) < max(b.level))
SELECT meter_id, shifted_on, level_before, level_after, 1 - parts / whole AS explained FROM splits
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY round(parts / whole, 12), shifted_on) = 1
"""


#: Starting points from which segments are sought; the best division counts.
SEGMENT_STARTS = 8


def load_segments(profiles: DataFrame, segments: int = 4) -> tuple[DataFrame, DataFrame]:
    """``meter_id, segment, distance`` of ``profiles`` (``meter_id, profile``) and each segment's number of meters and centre.

    Profiles are compared by their shares of the day, so that a large and a small household are alike. Meters without
    a whole profile, or without use, have no segment.
    """
    total = F.aggregate("profile", F.lit(0.0), lambda a, x: a + x)
    shapes = profiles.select("meter_id", F.when(total > 0, F.transform("profile", lambda x: x / total)).alias("shape"))
    shapes = cut_lineage(shapes)
    known = shapes.where("shape is not null")
    distinct = [r.shape for r in known.select("shape").distinct().limit(segments + 1).collect()]
    if len(distinct) <= segments:
        told = known.withColumn("part", F.array_position(F.array(*[F.array(*map(F.lit, d)) for d in distinct]), F.col("shape")).cast("int")) \
            if distinct else known.withColumn("part", F.lit(0))
    else:
        points = known.withColumn("features", array_to_vector("shape")).cache()
        models = [KMeans(k=segments, seed=s, maxIter=100, tol=1e-6, predictionCol="part").fit(points) for s in range(SEGMENT_STARTS)]
        told = cut_lineage(min(models, key=lambda m: m.summary.trainingCost).transform(points).select("meter_id", "shape", "part"))
        points.unpersist()
    centres = told.groupBy("part").agg(F.count("*").alias("meters"), F.array(*[F.avg(F.col("shape")[h]) for h in range(24)]).alias("centre"))
    # One row per segment.
    centres = cut_lineage(centres.withColumn("segment", F.row_number().over(Window.orderBy(F.desc("meters"), "part"))))
    apart = F.sqrt(F.aggregate(F.zip_with("shape", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, x: a + x))
    placed = told.join(F.broadcast(centres), "part").select("meter_id", "segment", apart.alias("distance"))
    none = shapes.where("shape is null").select("meter_id", F.lit(None).cast("int").alias("segment"), F.lit(None).cast("double").alias("distance"))
    return placed.unionByName(none), centres.select("segment", "meters", "centre")


def meter_load_segments(spark: SparkSession, tables_dir: str, segments: int = 4) -> DataFrame:
    """Group customer meters by the shape of their typical day, for tariffs and load planning.

    The segments' centres and numbers of meters are written as a table.
    """
    placed, centres = load_segments(meter_daily_profile(spark, tables_dir).select("meter_id", "profile"), segments)
    centres.write.parquet(f"{run_folder(spark, 'meter_load_segments')}/centres")
    return placed
