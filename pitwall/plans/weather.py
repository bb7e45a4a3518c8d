"""Weather jobs: per-session summaries, feed gaps, and the weather in force at each lap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.asof import asof_latest
from pitwall.plans import inputs
from pitwall.plans.laps import valid_lap
from pitwall.sources import tables

GAP_MS = 90_000
"""Consecutive weather readings further apart than this leave a hole in the feed."""


def weather_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: range and mean of air and track temperature, humidity, wind, and rain readings."""
    w = inputs.clean_weather(spark, data_dir)
    return w.groupBy("SessionKey").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("AirTemp").alias("air_min"),
        F.max("AirTemp").alias("air_max"),
        F.avg("AirTemp").alias("air_mean"),
        F.min("TrackTemp").alias("track_min"),
        F.max("TrackTemp").alias("track_max"),
        F.avg("TrackTemp").alias("track_mean"),
        F.avg("Humidity").alias("humidity_mean"),
        F.avg("WindSpeed").alias("wind_mean"),
        F.count(F.when(F.col("Rainfall"), F.lit(1))).alias("rain_readings"),
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
    )


WEATHER_SESSION_SUMMARY_SQL = """
SELECT SessionKey, count(*) AS readings, min(AirTemp) AS air_min, max(AirTemp) AS air_max, avg(AirTemp) AS air_mean,
       min(TrackTemp) AS track_min, max(TrackTemp) AS track_max, avg(TrackTemp) AS track_mean,
       avg(Humidity) AS humidity_mean, avg(WindSpeed) AS wind_mean,
       count(*) FILTER (WHERE Rainfall) AS rain_readings, min(Time) AS first_time, max(Time) AS last_time
FROM (SELECT DISTINCT * FROM weather) GROUP BY SessionKey
"""


def feed_gaps(times: DataFrame, keys: list[str], time: str, min_gap_ms: int) -> DataFrame:
    """Consecutive distinct times per key that lie more than ``min_gap_ms`` apart.

    The distinct step shrinks the readings to one row per (key, time) before
    the ordered window runs.
    """
    distinct = times.where(F.col(time).isNotNull()).select(*keys, time).distinct()
    nxt = F.lead(time).over(Window.partitionBy(*keys).orderBy(time))
    pairs = distinct.select(*keys, F.col(time).alias("gap_start"), nxt.alias("gap_end"))
    return pairs.where(F.col("gap_end") - F.col("gap_start") > F.lit(min_gap_ms)).withColumn(
        "gap_ms", F.col("gap_end") - F.col("gap_start")
    )


def weather_gaps(spark: SparkSession, data_dir: str, *, min_gap_ms: int = GAP_MS) -> DataFrame:
    """Holes in each session's weather feed: consecutive readings more than 90 seconds apart."""
    return feed_gaps(tables.weather(spark, data_dir), ["SessionKey"], "Time", min_gap_ms)


WEATHER_GAPS_SQL = """
WITH t AS (SELECT DISTINCT SessionKey, Time FROM weather WHERE Time IS NOT NULL),
p AS (SELECT SessionKey, Time AS gap_start, lead(Time) OVER (PARTITION BY SessionKey ORDER BY Time) AS gap_end FROM t)
SELECT SessionKey, gap_start, gap_end, gap_end - gap_start AS gap_ms FROM p WHERE gap_end - gap_start > 90000
"""

LAP_WEATHER_COLUMNS = ["AirTemp", "TrackTemp", "Humidity", "Rainfall", "WindSpeed"]


def lap_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lap with the latest weather reading at or before its start in the same session."""
    laps = inputs.clean_laps(spark, data_dir).select(
        "SessionKey", "DriverNumber", "LapNumber", "LapStartTime", "LapTime"
    )
    readings = inputs.clean_weather(spark, data_dir).select("SessionKey", "Time", *LAP_WEATHER_COLUMNS)
    joined = asof_latest(
        laps,
        readings,
        keys=["SessionKey"],
        row_time="LapStartTime",
        reading_time="Time",
        reading_columns=LAP_WEATHER_COLUMNS,
        prefer=["AirTemp", "TrackTemp"],
    )
    return joined.select(
        "SessionKey", "DriverNumber", "LapNumber", "LapStartTime", "LapTime", *LAP_WEATHER_COLUMNS,
        (F.col("LapStartTime") - F.col("_r_time")).alias("reading_age_ms"),
    )


LAP_WEATHER_ASOF_SQL = """
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY SessionKey, Time ORDER BY AirTemp DESC NULLS LAST, TrackTemp DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM weather))
  WHERE rn = 1
),
l AS (SELECT DISTINCT * FROM laps)
SELECT l.SessionKey, l.DriverNumber, l.LapNumber, l.LapStartTime, l.LapTime,
       w.AirTemp, w.TrackTemp, w.Humidity, w.Rainfall, w.WindSpeed, l.LapStartTime - w.Time AS reading_age_ms
FROM l ASOF LEFT JOIN w ON l.SessionKey = w.SessionKey AND l.LapStartTime >= w.Time
"""


def lap_weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: lap-time change per degree of track temperature, within drivers.

    Laps are repeat-free, valid (positive, accurate lap time) and pit-free,
    each joined to the weather in force at its start (as in
    :func:`lap_weather_asof`); laps without a track temperature are left out.
    The slope is least squares after removing each driver's own mean lap
    time and temperature in the session, so faster drivers running at other
    times do not pass for a weather effect:
    ``sum_d n_d * cov_pop_d(temp, lap) / sum_d n_d * var_pop_d(temp)``, null
    when the temperature never varies within a driver.  Everything is
    aggregation: per (session, driver) first, then per session.
    """
    laps = inputs.clean_laps(spark, data_dir).where(
        valid_lap() & F.col("PitOutTime").isNull() & F.col("PitInTime").isNull()
    ).select("SessionKey", "DriverNumber", "LapNumber", "LapStartTime", "LapTime")
    readings = inputs.clean_weather(spark, data_dir).select("SessionKey", "Time", "AirTemp", "TrackTemp")
    joined = asof_latest(
        laps, readings, keys=["SessionKey"], row_time="LapStartTime", reading_time="Time",
        reading_columns=["AirTemp", "TrackTemp"], prefer=["AirTemp", "TrackTemp"],
    ).where(F.col("TrackTemp").isNotNull())
    x, y = F.col("TrackTemp"), F.col("LapTime").cast("double")
    per_driver = joined.groupBy("SessionKey", "DriverNumber").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
    )
    spread = F.sum(F.col("n") * F.col("vx"))
    return per_driver.groupBy("SessionKey").agg(
        F.sum("n").alias("laps"),
        F.count(F.lit(1)).alias("drivers"),
        F.min("lo").alias("min_track_temp"),
        F.max("hi").alias("max_track_temp"),
        F.when(spread > F.lit(0.0), F.sum(F.col("n") * F.col("cxy")) / spread).alias("slope_ms_per_degree"),
    )


LAP_WEATHER_EFFECT_SQL = """
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY SessionKey, Time ORDER BY AirTemp DESC NULLS LAST, TrackTemp DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM weather))
  WHERE rn = 1
),
l AS (
  SELECT * FROM (SELECT DISTINCT * FROM laps)
  WHERE LapTime IS NOT NULL AND LapTime > 0 AND IsAccurate AND PitOutTime IS NULL AND PitInTime IS NULL
),
j AS (
  SELECT l.SessionKey, l.DriverNumber, CAST(l.LapTime AS DOUBLE) AS y, w.TrackTemp AS x
  FROM l ASOF JOIN w ON l.SessionKey = w.SessionKey AND l.LapStartTime >= w.Time
  WHERE w.TrackTemp IS NOT NULL
),
d AS (
  SELECT SessionKey, DriverNumber, count(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, min(x) AS lo, max(x) AS hi
  FROM j GROUP BY SessionKey, DriverNumber
)
SELECT SessionKey, sum(n) AS laps, count(*) AS drivers, min(lo) AS min_track_temp, max(hi) AS max_track_temp,
       CASE WHEN sum(n * vx) > 0 THEN sum(n * cxy) / sum(n * vx) END AS slope_ms_per_degree
FROM d GROUP BY SessionKey
"""
"""Within-driver least-squares slope of lap time on track temperature at lap start, per session."""
