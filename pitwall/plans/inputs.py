"""Prepared inputs shared by the jobs: repeat-free laps and samples, stint-numbered laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.alignment import place_samples, scale_brake
from pitwall.operators.dedup import distinct_rows
from pitwall.operators.stints import number_stints
from pitwall.sources import tables


def clean_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored laps with exact repeated rows removed."""
    return distinct_rows(tables.laps(spark, data_dir))


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored car samples with exact repeats removed (all columns compared)."""
    return distinct_rows(tables.car_data(spark, data_dir))


def braked_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat-free car samples with ``Brake`` on the 0/100 scale, placed for matching them to laps."""
    return scale_brake(distinct_rows(place_samples(tables.car_data(spark, data_dir))))


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weather readings with exact repeats removed."""
    return distinct_rows(tables.weather(spark, data_dir))


def stint_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat-free laps with ``Stint_Actual`` and ``StintLapNumber`` (all columns kept)."""
    return number_stints(clean_laps(spark, data_dir))
