"""Race weekends on the track: landing raw telemetry packets, and where drivers gain and lose time along a lap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.corners import STEPS, corner_speeds, find_corners, speed_steps
from pitwall.operators.dedup import distinct_rows
from pitwall.operators.distance import BOUNDS, LAP, distance_curves, speed_samples, times_at_shares
from pitwall.plans.laps import valid_lap
from pitwall.session import checkpoint_dir, dataset_store
from pitwall.sources import packets as packet_source
from pitwall.sources import store, tables

SESSION_PARTITION = ("Year", "Event", "Session")


def land_packets(packets: DataFrame, root: str) -> None:
    """Write typed samples and quarantined packets under ``root``, partitioned by session.

    Only sessions that the packets hold are replaced, each in one commit at
    the end of the write, so a run that stops half way changes nothing and a
    repeated one adds nothing.
    """
    store.write_sessions(packet_source.packet_samples(packets), f"{root}/samples", SESSION_PARTITION)
    store.write_sessions(packet_source.quarantined_packets(packets), f"{root}/quarantine", SESSION_PARTITION)


def telemetry_packet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the packets of every session as typed samples; return the stored samples."""
    packets = tables.read_table(spark, data_dir, "telemetry_packets")
    root = dataset_store(spark, data_dir, "telemetry_packet_ingest")
    land_packets(packets, root)
    schema = packet_source.packet_samples(packets).schema
    return store.scan_session(spark, f"{root}/samples", schema=schema).select(*schema.fieldNames())


PACKET_SAMPLES_CTE = """
p AS (
  SELECT *, row_number() OVER (PARTITION BY SessionKey, CarNumber, packet_no ORDER BY sent_at DESC, packet_id DESC) AS version
  FROM telemetry_packets WHERE len(list_filter(samples, lambda s: s.SessionTime IS NOT NULL)) > 0),
samples AS (
  SELECT DISTINCT Year, Event, Session, SessionKey, CarNumber, s.SessionTime, s.RPM, s.Speed, s.nGear, s.Throttle, s.Brake, s.DRS
  FROM (SELECT *, unnest(samples) AS s FROM p WHERE version = 1) WHERE s.SessionTime IS NOT NULL)"""

TELEMETRY_PACKET_INGEST_SQL = f"WITH {PACKET_SAMPLES_CTE} SELECT * FROM samples"
"""Distinct timed samples of the latest usable version of every packet."""


TRACK = ("Year", "Event")


def _weekend_curves(spark: SparkSession, data_dir: str, laps: DataFrame) -> DataFrame:
    packets = tables.read_table(spark, data_dir, "telemetry_packets")
    return distance_curves(laps, speed_samples(packet_source.packet_samples(packets)), ("LapTime", *TRACK))


def _valid_weekend_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    laps = tables.read_table(spark, data_dir, "weekend_laps").where(valid_lap())
    return distinct_rows(laps.select(*LAP, "LapTime", *BOUNDS, *TRACK))


def _fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's fastest valid lap of every session (ties: smaller lap number)."""
    laps = _valid_weekend_laps(spark, data_dir)
    fastest = F.min(F.struct("LapTime", "LapNumber", *BOUNDS, *TRACK)).alias("lap")
    return laps.groupBy("SessionKey", "DriverNumber").agg(fastest).select("SessionKey", "DriverNumber", "lap.*")


def lap_delta_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's fastest lap against the session's fastest, at every percent of lap distance.

    ``delta_ms`` is how much later than on the reference lap the driver got
    there; it grows where time is lost.  The reference is the fastest lap
    among those with telemetry.
    """
    curves = _weekend_curves(spark, data_dir, _fastest_laps(spark, data_dir))
    trace = times_at_shares(curves, keep=("LapTime",)).withColumnRenamed("share", "percent")
    field = Window.partitionBy("SessionKey", "percent").orderBy("LapTime", "DriverNumber")
    delta = F.col("elapsed_ms") - F.first("elapsed_ms").over(field)
    return trace.select(*LAP, "percent", "distance_m", "elapsed_ms", delta.alias("delta_ms"))


_CURVES_CTE = """
v AS (
  SELECT SessionKey, CarNumber, SessionTime, avg(Speed) AS Speed FROM samples WHERE Speed IS NOT NULL
  GROUP BY SessionKey, CarNumber, SessionTime),
m AS (
  SELECT l.*, v.SessionTime AS t, v.Speed,
         coalesce(v.Speed * (v.SessionTime - lag(v.SessionTime) OVER w) / 3600.0, 0.0) AS step
  FROM chosen l JOIN v ON v.SessionKey = l.SessionKey AND v.CarNumber = l.DriverNumber
   AND v.SessionTime >= l.LapStartTime AND v.SessionTime < l.Sector3SessionTime
  WINDOW w AS (PARTITION BY l.SessionKey, l.DriverNumber, l.LapNumber ORDER BY v.SessionTime)),
c AS (
  SELECT *, sum(step) OVER (PARTITION BY SessionKey, DriverNumber, LapNumber ORDER BY t
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d FROM m),
b AS (
  SELECT *, lag(d) OVER w AS d0, lag(t) OVER w AS t0, max(d) OVER (PARTITION BY SessionKey, DriverNumber, LapNumber) AS total
  FROM c WINDOW w AS (PARTITION BY SessionKey, DriverNumber, LapNumber ORDER BY t)),
shares AS (
  SELECT SessionKey, DriverNumber, LapNumber, LapTime, CAST(k AS INTEGER) AS percent, reached AS distance_m,
         CASE WHEN d0 IS NULL THEN t ELSE t0 + (reached - d0) / (d - d0) * (t - t0) END - LapStartTime AS elapsed_ms
  FROM (SELECT *, CASE WHEN k = 100 THEN total ELSE least(total, k * total / 100) END AS reached FROM b, range(0, 101) r(k) WHERE total > 0)
  WHERE (k = 0 AND d0 IS NULL) OR (k > 0 AND reached > d0 AND reached <= d))"""

LAP_DELTA_TRACE_SQL = f"""
WITH {PACKET_SAMPLES_CTE},
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY SessionKey, DriverNumber ORDER BY LapTime, LapNumber) AS rn
    FROM weekend_laps WHERE LapTime > 0 AND IsAccurate) WHERE rn = 1),
{_CURVES_CTE}
SELECT SessionKey, DriverNumber, LapNumber, percent, distance_m, elapsed_ms,
       elapsed_ms - first_value(elapsed_ms) OVER (PARTITION BY SessionKey, percent ORDER BY LapTime, DriverNumber) AS delta_ms
FROM shares
"""
"""Every percent of distance of each driver's fastest lap, by comparing all samples with all percents."""


TRACK_PARTS = 25
LONGEST_SILENCE_MS = 1000


def track_dominance(spark: SparkSession, data_dir: str, *, parts: int = TRACK_PARTS, longest_silence_ms: int = LONGEST_SILENCE_MS) -> DataFrame:
    """Each driver's best time through every part of the track, against the session's best there.

    All valid laps count whose telemetry has no silence longer than
    ``longest_silence_ms``, from the lap's start to its end, as missing
    samples falsify distance.
    """
    curves = _weekend_curves(spark, data_dir, _valid_weekend_laps(spark, data_dir))
    lap = Window.partitionBy(*LAP)
    silence = F.col("SessionTime") - F.coalesce("before_time", "LapStartTime")
    complete = curves.withColumns(
        {"silence": F.max(silence).over(lap), "rest": F.min(F.col("Sector3SessionTime") - F.col("SessionTime")).over(lap)}
    ).where(F.greatest("silence", "rest") <= longest_silence_ms)
    reached = times_at_shares(complete, parts)
    took = F.col("elapsed_ms") - F.lag("elapsed_ms").over(lap.orderBy("share"))
    best = reached.withColumn("took", took).where("share > 0").groupBy("SessionKey", "DriverNumber", F.col("share").alias("part")).agg(F.min("took").alias("best_ms"))
    gap = F.col("best_ms") - F.min("best_ms").over(Window.partitionBy("SessionKey", "part"))
    return best.select("SessionKey", "DriverNumber", "part", "best_ms", gap.alias("gap_ms"))


TRACK_DOMINANCE_SQL = f"""
WITH {PACKET_SAMPLES_CTE},
chosen AS (SELECT DISTINCT * FROM weekend_laps WHERE LapTime > 0 AND IsAccurate),
{_CURVES_CTE},
whole AS (
  SELECT SessionKey, DriverNumber, LapNumber FROM b GROUP BY ALL
  HAVING max(t - coalesce(t0, LapStartTime)) <= 1000 AND min(Sector3SessionTime - t) <= 1000),
took AS (
  SELECT SessionKey, DriverNumber, percent // 4 AS part,
         elapsed_ms - lag(elapsed_ms) OVER (PARTITION BY SessionKey, DriverNumber, LapNumber ORDER BY percent) AS ms
  FROM shares JOIN whole USING (SessionKey, DriverNumber, LapNumber) WHERE percent % 4 = 0),
best AS (SELECT SessionKey, DriverNumber, CAST(part AS INTEGER) AS part, min(ms) AS best_ms FROM took WHERE part > 0 GROUP BY ALL)
SELECT *, best_ms - min(best_ms) OVER (PARTITION BY SessionKey, part) AS gap_ms FROM best
"""
"""Best time of each driver through each 25th of the lap distance, over laps with complete telemetry."""


def corner_speed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every driver's speeds into, in and out of each corner on their fastest lap, against the session's best.

    The corners of a weekend's track are found once, as dips of the mean speed
    over all its sessions' fastest laps by share of lap distance, so a corner has
    the same number for every driver and session.  ``lap_share`` tells where
    it lies; ``slower_kmh`` is how much slower the driver's slowest point is
    than that of the session's fastest driver in this corner.
    """
    checkpoint_dir(spark)
    curves = _weekend_curves(spark, data_dir, _fastest_laps(spark, data_dir))
    steps = speed_steps(curves, (*TRACK, *LAP)).checkpoint()
    profile = steps.groupBy(*TRACK, "step").agg(F.avg("speed").alias("speed"))
    speeds = corner_speeds(steps, find_corners(profile, TRACK), TRACK, LAP)
    fastest = F.max("min_speed").over(Window.partitionBy("SessionKey", "corner"))
    return speeds.select(
        *LAP, "corner", ((F.col("apex") + 0.5) / STEPS).alias("lap_share"), "entry_speed", "min_speed", "exit_speed",
        (fastest - F.col("min_speed")).alias("slower_kmh"),
    )
