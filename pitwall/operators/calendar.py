"""Venue time zones and local wall-clock dates.

Dates are stored as UTC instants.  A venue's zone changes how an instant is
shown, never the instant, so localised columns are added beside the stored
ones as ``TIMESTAMP_NTZ`` wall-clock readings, with the zone's daylight-saving
rules at that instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.scalars import local_wall_clock

VENUE_KEY = ("Country", "Location")


def venue_zones(timezones: DataFrame) -> DataFrame:
    """One zone per venue: the smallest distinct zone text when a venue has several rows."""
    return timezones.groupBy(*VENUE_KEY).agg(F.min("Timezone").alias("Timezone"))


def attach_zone(df: DataFrame, timezones: DataFrame) -> DataFrame:
    """``df`` with its venue's ``Timezone``, matched on exact Country and Location; no match gives null.

    The zone lookup has one row per venue; the planner broadcasts it when its
    measured size allows and falls back to a shuffle join otherwise.
    """
    return df.join(venue_zones(timezones), list(VENUE_KEY), "left")


def localise(df: DataFrame, date_columns, zone: str = "Timezone", suffix: str = "Local") -> DataFrame:
    """Add ``<name><suffix>``: the local wall-clock time of each epoch-millisecond column."""
    return df.withColumns({f"{c}{suffix}": local_wall_clock(c, zone) for c in date_columns})
