"""Calendar jobs: localised race weekends and sessions, and the per-session overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.calendar import attach_zone, localise
from pitwall.plans import inputs
from pitwall.plans.store import save
from pitwall.schemas import SCHEDULE_DATE_COLUMNS
from pitwall.sources import tables


def localised_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    calendar = attach_zone(tables.race_calendar(spark, data_dir), tables.timezones(spark, data_dir))
    return localise(calendar, SCHEDULE_DATE_COLUMNS)


def calendar_localisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each race weekend with its venue zone and the local time of the event and its five sessions.

    The localised calendar (all stored columns plus the local ones) is stored
    and returned.
    """
    local = localised_calendar(spark, data_dir)
    stored = save(local, spark, data_dir, "calendar_localisation")
    return stored.select(
        "Year", "RoundNumber", "Country", "Location", "Timezone",
        *[f"{c}Local" for c in SCHEDULE_DATE_COLUMNS],
    )


def _local_sql(col: str) -> str:
    return (
        f"CASE WHEN z.Timezone IS NOT NULL AND {col} IS NOT NULL "
        f"THEN timezone(z.Timezone, make_timestamptz({col} * 1000)) END"
    )


_ZONES_SQL = "SELECT Country, Location, min(Timezone) AS Timezone FROM timezones GROUP BY Country, Location"

CALENDAR_LOCALISATION_SQL = (
    "SELECT c.Year, c.RoundNumber, c.Country, c.Location, z.Timezone, "
    + ", ".join(f"{_local_sql('c.' + col)} AS {col}Local" for col in SCHEDULE_DATE_COLUMNS)
    + f" FROM race_calendar c LEFT JOIN ({_ZONES_SQL}) z ON c.Country = z.Country AND c.Location = z.Location"
)
"""Race weekends with venue zone and local event and session times."""


def localised_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = attach_zone(tables.session_list(spark, data_dir), tables.timezones(spark, data_dir))
    return localise(sessions, ["SessionDate"])


def session_localisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session with its venue zone and local start time."""
    return localised_sessions(spark, data_dir).select(
        "SessionKey", "Country", "Location", "Timezone", "SessionDateLocal"
    )


SESSION_LOCALISATION_SQL = f"""
SELECT s.SessionKey, s.Country, s.Location, z.Timezone, {_local_sql('s.SessionDate')} AS SessionDateLocal
FROM session_list s LEFT JOIN ({_ZONES_SQL}) z ON s.Country = z.Country AND s.Location = z.Location
"""


def session_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: calendar format, local start, and its drivers, laps, samples and readings.

    Each table is reduced to one row per session before the joins, so the
    joins only ever see session-sized inputs.
    """
    sessions = localised_sessions(spark, data_dir)
    formats = tables.race_calendar(spark, data_dir).groupBy("Year", "RoundNumber").agg(
        F.min("EventFormat").alias("EventFormat")
    )
    lap_counts = inputs.clean_laps(spark, data_dir).groupBy("SessionKey").agg(
        F.count_distinct("DriverNumber").alias("drivers"), F.count(F.lit(1)).alias("laps")
    )
    sample_counts = inputs.clean_samples(spark, data_dir).groupBy("SessionKey").agg(
        F.count(F.lit(1)).alias("samples")
    )
    reading_counts = inputs.clean_weather(spark, data_dir).groupBy("SessionKey").agg(
        F.count(F.lit(1)).alias("readings")
    )
    out = (
        sessions.join(formats, ["Year", "RoundNumber"], "left")
        .join(lap_counts, "SessionKey", "left")
        .join(sample_counts, "SessionKey", "left")
        .join(reading_counts, "SessionKey", "left")
    )
    return out.select(
        "SessionKey", "Event", "Session", "EventFormat", "SessionDateLocal",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("drivers", "laps", "samples", "readings")],
    )


SESSION_OVERVIEW_SQL = f"""
WITH z AS ({_ZONES_SQL}),
f AS (SELECT Year, RoundNumber, min(EventFormat) AS EventFormat FROM race_calendar GROUP BY Year, RoundNumber),
l AS (SELECT SessionKey, count(DISTINCT DriverNumber) AS drivers, count(*) AS laps
      FROM (SELECT DISTINCT * FROM laps) GROUP BY SessionKey),
c AS (SELECT SessionKey, count(*) AS samples FROM (SELECT DISTINCT * FROM car_data) GROUP BY SessionKey),
w AS (SELECT SessionKey, count(*) AS readings FROM (SELECT DISTINCT * FROM weather) GROUP BY SessionKey)
SELECT s.SessionKey, s.Event, s.Session, f.EventFormat, {_local_sql('s.SessionDate')} AS SessionDateLocal,
       coalesce(l.drivers, 0) AS drivers, coalesce(l.laps, 0) AS laps,
       coalesce(c.samples, 0) AS samples, coalesce(w.readings, 0) AS readings
FROM session_list s
LEFT JOIN z ON s.Country = z.Country AND s.Location = z.Location
LEFT JOIN f ON s.Year = f.Year AND s.RoundNumber = f.RoundNumber
LEFT JOIN l ON s.SessionKey = l.SessionKey
LEFT JOIN c ON s.SessionKey = c.SessionKey
LEFT JOIN w ON s.SessionKey = w.SessionKey
"""
