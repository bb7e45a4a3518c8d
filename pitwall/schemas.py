"""Declared schemas of the stored tables and of the raw feed records.

Schemas bind columns by name.  Readers that get text (CSV snapshots, JSON
feeds) parse by these declarations instead of guessing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SESSION_KEYS = ("SessionKey",)
"""Identifies a session in every table; part of every keyed operation."""

LAP_KEY = ("SessionKey", "DriverNumber", "LapNumber")

LAP_MILLIS_COLUMNS = (
    "Time",
    "LapTime",
    "PitOutTime",
    "PitInTime",
    "Sector1Time",
    "Sector2Time",
    "Sector3Time",
    "Sector1SessionTime",
    "Sector2SessionTime",
    "Sector3SessionTime",
    "LapStartTime",
)
"""Lap columns that hold session-clock milliseconds."""


def _struct(fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LAP_RECORD_FIELDS = (
    [("DriverNumber", IntegerType()), ("LapNumber", IntegerType())]
    + [(name, LongType()) for name in LAP_MILLIS_COLUMNS]
    + [
        ("LapStartDate", LongType()),
        ("Compound", StringType()),
        ("Team", StringType()),
        ("TyreLife", IntegerType()),
        ("IsAccurate", BooleanType()),
    ]
)
"""Fields of one lap record as a feed sends it."""

LAPS = _struct(
    [
        ("Year", IntegerType()),
        ("Event", StringType()),
        ("Session", StringType()),
        ("SessionKey", LongType()),
    ]
    + LAP_RECORD_FIELDS
)

CAR_DATA = _struct(
    [
        ("Year", IntegerType()),
        ("Event", StringType()),
        ("Session", StringType()),
        ("SessionKey", LongType()),
        ("CarNumber", IntegerType()),
        ("SessionTime", LongType()),
        ("Date", TimestampType()),
        ("RPM", DoubleType()),
        ("Speed", DoubleType()),
        ("nGear", IntegerType()),
        ("Throttle", DoubleType()),
        ("Brake", BooleanType()),
        ("DRS", IntegerType()),
        ("Source", StringType()),
        ("ReceivedAt", TimestampType()),
    ]
)

WEATHER_RECORD_FIELDS = [
    ("Time", LongType()),
    ("AirTemp", DoubleType()),
    ("Humidity", DoubleType()),
    ("Pressure", DoubleType()),
    ("Rainfall", BooleanType()),
    ("TrackTemp", DoubleType()),
    ("WindDirection", IntegerType()),
    ("WindSpeed", DoubleType()),
]
"""Fields of one weather reading as a feed sends it."""

WEATHER = _struct(
    [
        ("Year", IntegerType()),
        ("Event", StringType()),
        ("Session", StringType()),
        ("SessionKey", LongType()),
    ]
    + WEATHER_RECORD_FIELDS
)

FEED_PAGES = _struct(
    [
        ("page_id", LongType()),
        ("SessionKey", LongType()),
        ("feed", StringType()),
        ("page_no", IntegerType()),
        ("fetched_at", TimestampType()),
        ("body", StringType()),
    ]
)

SESSION_LIST = _struct(
    [
        ("SessionKey", LongType()),
        ("Year", IntegerType()),
        ("RoundNumber", IntegerType()),
        ("Event", StringType()),
        ("Session", StringType()),
        ("Country", StringType()),
        ("Location", StringType()),
        ("SessionDate", LongType()),
    ]
)

TIMEZONES = _struct(
    [("Country", StringType()), ("Location", StringType()), ("Timezone", StringType())]
)

SCHEDULE_DATE_COLUMNS = (
    "EventDate",
    "Session1Date",
    "Session2Date",
    "Session3Date",
    "Session4Date",
    "Session5Date",
)

RACE_CALENDAR = _struct(
    [
        ("Year", IntegerType()),
        ("RoundNumber", IntegerType()),
        ("Country", StringType()),
        ("Location", StringType()),
        ("EventName", StringType()),
        ("EventFormat", StringType()),
        ("EventDate", LongType()),
        ("Session1", StringType()),
        ("Session1Date", LongType()),
        ("Session2", StringType()),
        ("Session2Date", LongType()),
        ("Session3", StringType()),
        ("Session3Date", LongType()),
        ("Session4", StringType()),
        ("Session4Date", LongType()),
        ("Session5", StringType()),
        ("Session5Date", LongType()),
    ]
)

TABLES = {
    "laps": LAPS,
    "car_data": CAR_DATA,
    "weather": WEATHER,
    "feed_pages": FEED_PAGES,
    "session_list": SESSION_LIST,
    "timezones": TIMEZONES,
    "race_calendar": RACE_CALENDAR,
}
