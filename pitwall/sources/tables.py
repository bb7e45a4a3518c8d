"""Loading the stored Parquet tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Columns bind by name, so stored files
may carry more columns than an operator uses; Catalyst prunes the scan to
the columns a plan needs and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Pattern a file stream uses to pick up table ``name``: its Parquet file or folder inside ``data_dir``."""
    return table_path(data_dir, name).replace(f"{name}.parquet", f"{name}[.]parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "laps")


def car_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_data")


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather")


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def session_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_list")


def timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timezones")


def race_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "race_calendar")
