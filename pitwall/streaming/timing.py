"""The timing screen of every session, kept current as laps stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.scalars import trimmed_upper
from pitwall.plans.laps import RACE_SESSIONS, valid_lap
from pitwall.schemas import LAPS
from pitwall.sources.store import write_sessions
from pitwall.streaming.common import job_dirs, land_rows, read_table_or_none


def timing_screen(laps: DataFrame) -> DataFrame:
    """One row per driver of each session: position, gap, laps done, last and best lap, and tyre.

    Races and sprints rank by laps done, then by who ended the last one first,
    and gaps are to the first car to end that lap; other sessions rank by best
    lap.  Equal drivers share a position.
    """
    first = F.min("Time").over(Window.partitionBy("SessionKey", "LapNumber"))
    last = F.max(F.struct("LapNumber", "Time", "LapTime", trimmed_upper("Compound").alias("Compound"), "TyreLife", "first"))
    drivers = laps.withColumn("first", first).groupBy("SessionKey", "DriverNumber").agg(
        F.max(F.col("Session").isin(*RACE_SESSIONS)).alias("race"), last.alias("last"), F.min(F.when(valid_lap(), F.col("LapTime"))).alias("best_lap_ms")
    )
    session = Window.partitionBy("SessionKey")
    running = F.rank().over(session.orderBy(F.desc("last.LapNumber"), "last.Time"))
    fastest = F.when(F.col("best_lap_ms").isNotNull(), F.rank().over(session.orderBy(F.asc_nulls_last("best_lap_ms"))))
    gap = F.when(F.col("race"), F.col("last.Time") - F.col("last.first")).otherwise(F.col("best_lap_ms") - F.min("best_lap_ms").over(session))
    return drivers.select(
        "SessionKey",
        "DriverNumber",
        F.when(F.col("race"), running).otherwise(fastest).cast("int").alias("position"),
        gap.alias("gap_ms"),
        F.col("last.LapNumber").alias("laps_done"),
        F.col("last.LapTime").alias("last_lap_ms"),
        "best_lap_ms",
        "last.Compound",
        "last.TyreLife",
    )


def streaming_timing_screen(spark: SparkSession, data_dir: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Keep the timing screens of all sessions current as laps arrive, in any order and however often repeated.

    After every micro-batch the screens of its sessions are made anew from
    their stored laps, so a restart at any point ends with the same screens.
    """
    table, _ = job_dirs(spark, data_dir, "streaming_timing_screen")

    def renew(stored: DataFrame, batch_id: int) -> None:
        sessions = stored.where(F.col("batch") == batch_id).select("SessionKey").distinct()
        write_sessions(timing_screen(stored.join(sessions, "SessionKey", "left_semi")), table)

    land_rows(spark, data_dir, "streaming_timing_screen", "weekend_laps", LAPS, renew, files_per_batch)
    schema = timing_screen(spark.createDataFrame([], LAPS)).schema
    screens = read_table_or_none(spark, table, schema)
    return spark.createDataFrame([], schema) if screens is None else screens.select(*schema.fieldNames())


STREAMING_TIMING_SCREEN_SQL = """
WITH l AS (SELECT DISTINCT * FROM weekend_laps),
d AS (
  SELECT SessionKey, DriverNumber, any_value(Session) IN ('R', 'S') AS race, max(LapNumber) AS laps_done,
         min(LapTime) FILTER (LapTime > 0 AND IsAccurate) AS best FROM l GROUP BY ALL),
s AS (
  SELECT d.*, l.Time, l.LapTime, upper(trim(l.Compound)) AS Compound, l.TyreLife,
         (SELECT min(o.Time) FROM l o WHERE o.SessionKey = d.SessionKey AND o.LapNumber = d.laps_done) AS first
  FROM d JOIN l ON l.SessionKey = d.SessionKey AND l.DriverNumber = d.DriverNumber AND l.LapNumber = d.laps_done)
SELECT a.SessionKey, a.DriverNumber,
       CAST(CASE WHEN a.race THEN 1 + count(*) FILTER (b.laps_done > a.laps_done OR (b.laps_done = a.laps_done AND b.Time < a.Time))
                 WHEN a.best IS NOT NULL THEN 1 + count(*) FILTER (b.best < a.best) END AS INTEGER) AS position,
       CASE WHEN a.race THEN a.Time - a.first ELSE a.best - min(b.best) END AS gap_ms,
       a.laps_done, a.LapTime AS last_lap_ms, a.best AS best_lap_ms, a.Compound, a.TyreLife
FROM s a JOIN s b ON a.SessionKey = b.SessionKey
GROUP BY a.SessionKey, a.DriverNumber, a.race, a.best, a.Time, a.first, a.laps_done, a.LapTime, a.Compound, a.TyreLife
"""
"""The final screens, by comparing every driver with all others of the session."""
