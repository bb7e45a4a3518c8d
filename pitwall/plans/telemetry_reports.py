"""Telemetry reports: speed traps, brake zones, coverage, resampling, gears, lateness and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.scalars import flag_to_percent, millis_to_duration
from pitwall.operators import alignment
from pitwall.plans import inputs
from pitwall.plans.store import save
from pitwall.sources import tables

DRS_OPEN = 10
"""A DRS reading at or above this means the flap is open."""

LATE_MS = 60_000
"""A sample received more than this long after it was taken counts as late."""


def _sector_rows(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    laps = inputs.clean_laps(spark, data_dir)
    samples = inputs.braked_samples(spark, data_dir)
    joined = alignment.lap_telemetry(
        laps, samples, sample_columns=(*alignment.SAMPLE_CHANNELS, *extra)
    )
    return alignment.label_sectors(joined)


def speed_trap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top speed and share of samples with DRS open, per lap and sector."""
    rows = _sector_rows(spark, data_dir, extra=("Speed", "DRS"))
    drs = F.col("DRS")
    return rows.groupBy("SessionKey", "DriverNumber", "LapNumber", "Sector").agg(
        F.max("Speed").alias("max_speed"),
        F.avg(F.when(drs.isNotNull(), (drs >= F.lit(DRS_OPEN)).cast("double"))).alias("drs_share"),
    )


SPEED_TRAP_SQL = """
WITH l AS (SELECT DISTINCT * FROM laps), s AS (SELECT DISTINCT * FROM car_data),
t AS (
  SELECT l.SessionKey, l.DriverNumber, l.LapNumber, s.Speed, s.DRS,
         CASE WHEN l.Sector1SessionTime IS NULL OR s.SessionTime < l.Sector1SessionTime THEN 1
              WHEN s.SessionTime < l.Sector2SessionTime THEN 2
              WHEN l.Sector2SessionTime IS NOT NULL THEN 3 END AS Sector
  FROM l JOIN s ON l.SessionKey = s.SessionKey AND l.DriverNumber = s.CarNumber
   AND s.SessionTime >= l.LapStartTime AND s.SessionTime < l.Sector3SessionTime
)
SELECT SessionKey, DriverNumber, LapNumber, CAST(Sector AS INTEGER) AS Sector, max(Speed) AS max_speed,
       avg(CASE WHEN DRS IS NOT NULL THEN CAST(DRS >= 10 AS DOUBLE) END) AS drs_share
FROM t GROUP BY SessionKey, DriverNumber, LapNumber, Sector
"""


def brake_zone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Braking applications per lap and sector, as runs of consecutive braking samples.

    Each distinct lap row counts its own zones, told apart by a hash of all
    its columns.  Samples are ordered within it by session time (ties: larger
    brake first); a zone starts at a braking sample whose predecessor in the
    lap is absent, released (0) or unknown.
    """
    laps = inputs.clean_laps(spark, data_dir)
    laps = laps.withColumn("_lap_row", F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in laps.columns]))
    matched = alignment.lap_telemetry(
        laps, inputs.braked_samples(spark, data_dir), lap_columns=(*alignment.LAP_COLUMNS, "_lap_row"), sample_columns=("Brake",)
    )
    rows = alignment.label_sectors(matched)
    in_lap = Window.partitionBy("SessionKey", "_lap_row").orderBy(F.asc("SessionTime"), F.desc_nulls_last("Brake"))
    braking = F.col("Brake") == F.lit(100.0)
    prev_braking = F.coalesce(F.lag("Brake").over(in_lap) == F.lit(100.0), F.lit(False))
    marked = rows.select(
        "SessionKey", "DriverNumber", "LapNumber", "Sector",
        F.coalesce(braking, F.lit(False)).alias("_braking"),
        F.coalesce(braking & ~prev_braking, F.lit(False)).alias("_start"),
    )
    return marked.groupBy("SessionKey", "DriverNumber", "LapNumber", "Sector").agg(
        F.count(F.when(F.col("_start"), F.lit(1))).alias("brake_zones"),
        F.count(F.when(F.col("_braking"), F.lit(1))).alias("braking_samples"),
    )


BRAKE_ZONE_COUNT_SQL = """
WITH l AS (SELECT DISTINCT * FROM laps), s AS (SELECT DISTINCT * FROM car_data),
t AS (
  SELECT l.*, s.SessionTime, CAST(s.Brake AS DOUBLE) * 100.0 AS BrakeP,
         CASE WHEN l.Sector1SessionTime IS NULL OR s.SessionTime < l.Sector1SessionTime THEN 1
              WHEN s.SessionTime < l.Sector2SessionTime THEN 2
              WHEN l.Sector2SessionTime IS NOT NULL THEN 3 END AS Sector
  FROM l JOIN s ON l.SessionKey = s.SessionKey AND l.DriverNumber = s.CarNumber
   AND s.SessionTime >= l.LapStartTime AND s.SessionTime < l.Sector3SessionTime
),
m AS (
  SELECT SessionKey, DriverNumber, LapNumber, Sector, BrakeP,
         lag(BrakeP) OVER (PARTITION BY SessionKey, DriverNumber, LapNumber, Time, LapTime, PitOutTime, PitInTime,
                                        Sector1Time, Sector2Time, Sector3Time, Sector1SessionTime, Sector2SessionTime,
                                        Sector3SessionTime, LapStartTime, LapStartDate, Compound, Team, TyreLife, IsAccurate,
                                        Year, Event, Session
                           ORDER BY SessionTime, BrakeP DESC NULLS LAST) AS prev
  FROM t
)
SELECT SessionKey, DriverNumber, LapNumber, CAST(Sector AS INTEGER) AS Sector,
       count(*) FILTER (WHERE BrakeP = 100 AND NOT coalesce(prev = 100, false)) AS brake_zones,
       count(*) FILTER (WHERE BrakeP = 100) AS braking_samples
FROM m GROUP BY SessionKey, DriverNumber, LapNumber, Sector
"""

SPAN = ["SessionKey", "DriverNumber", "LapNumber", "LapStartTime", "Sector3SessionTime"]


def telemetry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lap: distinct sample times, the longest silence between them, and samples per second.

    Gaps count the lap start and end as bounds; a lap without samples has one
    gap, its whole length.  Sample times are made distinct per car before
    the join.  Each lap's gaps are found within its time bins first, where its
    samples lie together, then between the bins.
    """
    laps = inputs.clean_laps(spark, data_dir).where(
        F.col("LapStartTime").isNotNull() & F.col("Sector3SessionTime").isNotNull()
    )
    spans = laps.select(*SPAN).distinct()
    samples = tables.car_data(spark, data_dir).select("SessionKey", "CarNumber", "SessionTime")
    times = alignment.place_samples(samples).where(F.col("SessionTime").isNotNull()).distinct()
    hits = alignment.lap_telemetry(spans, times, lap_columns=SPAN[1:], sample_columns=(), keep_bin=True)
    in_bin = Window.partitionBy(*SPAN, alignment.TIME_BIN).orderBy("SessionTime")
    bins = (
        hits.withColumn("_gap", F.col("SessionTime") - F.lag("SessionTime").over(in_bin))
        .groupBy(*SPAN, alignment.TIME_BIN)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max("_gap").alias("_inner"),
            F.min("SessionTime").alias("_first"),
            F.max("SessionTime").alias("_last"),
        )
    )
    in_span = Window.partitionBy(*SPAN).orderBy(alignment.TIME_BIN)
    before = F.coalesce(F.lag("_last").over(in_span), F.col("LapStartTime"))
    stats = bins.withColumn("_gap", F.greatest("_inner", F.col("_first") - before)).groupBy(*SPAN).agg(
        F.sum("_n").alias("_n"),
        F.max("_gap").alias("_inner"),
        F.max("_last").alias("_last"),
    )
    length = F.col("Sector3SessionTime") - F.col("LapStartTime")
    samples = F.coalesce(F.col("_n"), F.lit(0))
    max_gap = F.when(
        F.col("_n").isNull(), length
    ).otherwise(F.greatest(F.col("_inner"), F.col("Sector3SessionTime") - F.col("_last")))
    return laps.select(*SPAN).join(stats, SPAN, "left").select(
        "SessionKey", "DriverNumber", "LapNumber",
        samples.cast("long").alias("samples"),
        max_gap.cast("long").alias("max_gap_ms"),
        F.when(length > 0, samples / (length / F.lit(1000.0))).alias("samples_per_s"),
    )


TELEMETRY_COVERAGE_SQL = """
WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM laps) WHERE LapStartTime IS NOT NULL AND Sector3SessionTime IS NOT NULL),
sp AS (SELECT DISTINCT SessionKey, DriverNumber, LapNumber, LapStartTime, Sector3SessionTime FROM l),
t AS (SELECT DISTINCT SessionKey, CarNumber, SessionTime FROM car_data WHERE SessionTime IS NOT NULL),
h AS (
  SELECT sp.*, t.SessionTime,
         t.SessionTime - coalesce(lag(t.SessionTime) OVER (PARTITION BY sp.SessionKey, sp.DriverNumber, sp.LapNumber,
                                  sp.LapStartTime, sp.Sector3SessionTime ORDER BY t.SessionTime), sp.LapStartTime) AS gap
  FROM sp JOIN t ON sp.SessionKey = t.SessionKey AND sp.DriverNumber = t.CarNumber
   AND t.SessionTime >= sp.LapStartTime AND t.SessionTime < sp.Sector3SessionTime
),
g AS (
  SELECT SessionKey, DriverNumber, LapNumber, LapStartTime, Sector3SessionTime,
         count(*) AS n, max(gap) AS inner_gap, max(SessionTime) AS last_t
  FROM h GROUP BY ALL
)
SELECT l.SessionKey, l.DriverNumber, l.LapNumber, coalesce(g.n, 0) AS samples,
       CASE WHEN g.n IS NULL THEN l.Sector3SessionTime - l.LapStartTime
            ELSE greatest(g.inner_gap, l.Sector3SessionTime - g.last_t) END AS max_gap_ms,
       CASE WHEN l.Sector3SessionTime > l.LapStartTime
            THEN coalesce(g.n, 0) / ((l.Sector3SessionTime - l.LapStartTime) / 1000.0) END AS samples_per_s
FROM l LEFT JOIN g ON l.SessionKey = g.SessionKey AND l.DriverNumber = g.DriverNumber AND l.LapNumber = g.LapNumber
 AND l.LapStartTime = g.LapStartTime AND l.Sector3SessionTime = g.Sector3SessionTime
"""


def samples_outside_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car and session: samples, how many fall in no timed lap of the car, and the first of those.

    Outside samples are found with an anti join on (session, car, time bin)
    plus the lap span, then counted together with all samples in one
    aggregation; null keys group together.
    """
    samples = inputs.braked_samples(spark, data_dir).select("SessionKey", "CarNumber", "SessionTime", alignment.TIME_BIN)
    spans = inputs.clean_laps(spark, data_dir).select(*SPAN)
    lap_side = alignment.lap_bins(spans).select(
        F.col("SessionKey").alias("_k"), F.col("DriverNumber").alias("_c"), alignment.TIME_BIN,
        F.col("LapStartTime").alias("_start"), F.col("Sector3SessionTime").alias("_end"),
    )
    cond = (
        (samples["SessionKey"] == lap_side["_k"])
        & (samples["CarNumber"] == lap_side["_c"])
        & (samples[alignment.TIME_BIN] == lap_side[alignment.TIME_BIN])
        & (samples["SessionTime"] >= lap_side["_start"])
        & (samples["SessionTime"] < lap_side["_end"])
    )
    outside = samples.join(lap_side, cond, "left_anti").select(
        "SessionKey", "CarNumber", "SessionTime", F.lit(True).alias("_out")
    )
    everything = samples.select("SessionKey", "CarNumber", "SessionTime", F.lit(False).alias("_out"))
    both = everything.unionByName(outside)
    return both.groupBy("SessionKey", "CarNumber").agg(
        F.count(F.when(~F.col("_out"), F.lit(1))).alias("samples"),
        F.count(F.when(F.col("_out"), F.lit(1))).alias("outside"),
        F.min(F.when(F.col("_out"), F.col("SessionTime"))).alias("first_outside"),
    )


SAMPLES_OUTSIDE_LAPS_SQL = """
WITH s AS (SELECT DISTINCT * FROM car_data), l AS (SELECT DISTINCT * FROM laps),
f AS (
  SELECT s.SessionKey, s.CarNumber, s.SessionTime,
         NOT EXISTS (SELECT 1 FROM l WHERE l.SessionKey = s.SessionKey AND l.DriverNumber = s.CarNumber
                     AND s.SessionTime >= l.LapStartTime AND s.SessionTime < l.Sector3SessionTime) AS out
  FROM s
)
SELECT SessionKey, CarNumber, count(*) AS samples, count(*) FILTER (WHERE out) AS outside,
       min(CASE WHEN out THEN SessionTime END) AS first_outside
FROM f GROUP BY SessionKey, CarNumber
"""


def telemetry_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car's telemetry resampled to one row per second of session clock, with mean channels."""
    s = inputs.clean_samples(spark, data_dir).where(F.col("SessionTime").isNotNull())
    return s.groupBy(
        "SessionKey", "CarNumber", F.floor(F.col("SessionTime") / F.lit(1000)).alias("second")
    ).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("Throttle").alias("mean_throttle"),
        F.avg("RPM").alias("mean_rpm"),
        F.avg("Speed").alias("mean_speed"),
        F.avg(F.col("Brake").cast("double")).alias("brake_share"),
        F.max("nGear").alias("max_gear"),
    )


TELEMETRY_PER_SECOND_SQL = """
SELECT SessionKey, CarNumber, CAST(floor(SessionTime / 1000) AS BIGINT) AS second, count(*) AS samples,
       avg(Throttle) AS mean_throttle, avg(RPM) AS mean_rpm, avg(Speed) AS mean_speed,
       avg(CAST(Brake AS DOUBLE)) AS brake_share, max(nGear) AS max_gear
FROM (SELECT DISTINCT * FROM car_data) WHERE SessionTime IS NOT NULL
GROUP BY SessionKey, CarNumber, second
"""


def gear_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples each car spent in each gear per session, and that gear's share of the car's samples."""
    counts = inputs.clean_samples(spark, data_dir).groupBy("SessionKey", "CarNumber", "nGear").agg(
        F.count(F.lit(1)).alias("samples")
    )
    car = Window.partitionBy("SessionKey", "CarNumber")
    return counts.withColumn("share", F.col("samples") / F.sum("samples").over(car))


GEAR_USAGE_SQL = """
SELECT SessionKey, CarNumber, nGear, count(*) AS samples,
       count(*) / sum(count(*)) OVER (PARTITION BY SessionKey, CarNumber) AS share
FROM (SELECT DISTINCT * FROM car_data) GROUP BY SessionKey, CarNumber, nGear
"""


def late_sample_report(spark: SparkSession, data_dir: str, *, late_ms: int = LATE_MS) -> DataFrame:
    """Per session and car: samples, how many arrived late, the worst lateness, and arrivals before the sample time."""
    s = inputs.clean_samples(spark, data_dir).where(F.col("Date").isNotNull() & F.col("ReceivedAt").isNotNull())
    late_us = F.unix_micros("ReceivedAt") - F.unix_micros("Date")
    return s.groupBy("SessionKey", "CarNumber").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(late_us > F.lit(late_ms * 1000), F.lit(1))).alias("late_samples"),
        F.floor(F.max(late_us) / F.lit(1000)).cast("long").alias("max_lateness_ms"),
        F.count(F.when(F.col("ReceivedAt") < F.col("Date"), F.lit(1))).alias("negative_samples"),
    )


LATE_SAMPLE_REPORT_SQL = """
SELECT SessionKey, CarNumber, count(*) AS samples,
       count(*) FILTER (WHERE epoch_us(ReceivedAt) - epoch_us(Date) > 60000000) AS late_samples,
       CAST(floor(max(epoch_us(ReceivedAt) - epoch_us(Date)) / 1000) AS BIGINT) AS max_lateness_ms,
       count(*) FILTER (WHERE ReceivedAt < Date) AS negative_samples
FROM (SELECT DISTINCT * FROM car_data) WHERE Date IS NOT NULL AND ReceivedAt IS NOT NULL
GROUP BY SessionKey, CarNumber
"""

DISTINCT_RSD = 0.01
"""Relative standard deviation of the distinct-count sketches (errors beyond 3% are rare)."""


def approx_distinct_cars(spark: SparkSession, data_dir: str, *, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct cars and car-session pairs per year, from mergeable HyperLogLog++ sketches."""
    s = tables.car_data(spark, data_dir)
    car = F.col("CarNumber")
    pair = F.when(F.col("SessionKey").isNotNull() & car.isNotNull(), F.struct("SessionKey", "CarNumber"))
    return s.groupBy("Year").agg(
        F.approx_count_distinct(car, rsd).alias("cars"),
        F.approx_count_distinct(pair, rsd).alias("car_sessions"),
    )


def normalize_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car samples with brake on a 0/100 scale and the session clock as an exact duration."""
    s = tables.car_data(spark, data_dir)
    return s.select(
        "SessionKey", "CarNumber", millis_to_duration("SessionTime").alias("SessionTime"),
        "Throttle", flag_to_percent("Brake").alias("Brake"), "RPM", "nGear",
    )


NORMALIZE_SAMPLES_SQL = """
SELECT SessionKey, CarNumber, to_milliseconds(SessionTime) AS SessionTime, Throttle,
       CAST(Brake AS DOUBLE) * 100.0 AS Brake, RPM, nGear
FROM car_data
"""

SAMPLE_CHECKS = ("null_key", "negative_time", "throttle_range", "gear_range", "rpm_range", "speed_range")


def check_samples(samples: DataFrame) -> DataFrame:
    """Samples with ``status`` ('clean' or 'quarantined') and the first failed check as ``reason``."""
    c = F.col
    reason = (
        F.when(c("SessionKey").isNull() | c("CarNumber").isNull() | c("SessionTime").isNull(), F.lit("null_key"))
        .when(c("SessionTime") < 0, F.lit("negative_time"))
        .when((c("Throttle") < 0) | (c("Throttle") > 100), F.lit("throttle_range"))
        .when((c("nGear") < 0) | (c("nGear") > 8), F.lit("gear_range"))
        .when(c("RPM") < 0, F.lit("rpm_range"))
        .when(c("Speed") < 0, F.lit("speed_range"))
    )
    return samples.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    )


def telemetry_sample_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split repeat-free car samples into clean and quarantined rows; store both, the latter with reasons."""
    checked = check_samples(inputs.clean_samples(spark, data_dir))
    stored = save(checked, spark, data_dir, "telemetry_sample_validation", partition_by=("status",))
    return stored.select(
        "SessionKey", "CarNumber", "SessionTime", "Throttle", "Brake", "RPM", "nGear", "Speed", "status", "reason"
    )


TELEMETRY_SAMPLE_VALIDATION_SQL = """
WITH r AS (
  SELECT *, CASE
      WHEN SessionKey IS NULL OR CarNumber IS NULL OR SessionTime IS NULL THEN 'null_key'
      WHEN SessionTime < 0 THEN 'negative_time'
      WHEN Throttle < 0 OR Throttle > 100 THEN 'throttle_range'
      WHEN nGear < 0 OR nGear > 8 THEN 'gear_range'
      WHEN RPM < 0 THEN 'rpm_range'
      WHEN Speed < 0 THEN 'speed_range' END AS reason
  FROM (SELECT DISTINCT * FROM car_data)
)
SELECT SessionKey, CarNumber, SessionTime, Throttle, Brake, RPM, nGear, Speed,
       CASE WHEN reason IS NULL THEN 'clean' ELSE 'quarantined' END AS status, reason
FROM r
"""
