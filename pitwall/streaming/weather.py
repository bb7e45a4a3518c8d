"""Streaming weather: the latest reading of each session as readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.schemas import WEATHER
from pitwall.sources import tables
from pitwall.streaming.common import add_updates, job_dirs, latest_rows, run_until_caught_up

LATEST_COLUMNS = ["Time", "AirTemp", "TrackTemp", "Humidity", "Rainfall", "WindSpeed"]


def streaming_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading per session: largest ``Time``, then largest air and track temperature.

    The state holds one reading per session; a reading that arrives after a
    later one loses the comparison and changes nothing.
    """
    table, checkpoint = job_dirs(spark, data_dir, "streaming_latest_weather")
    stream = spark.readStream.schema(WEATHER).parquet(tables.stream_path(data_dir, "weather"))
    latest = (
        stream.where(F.col("Time").isNotNull())
        .groupBy("SessionKey")
        .agg(F.max(F.struct(*LATEST_COLUMNS)).alias("r"))
        .select("SessionKey", *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS])
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_updates(table, batch, batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(merge)
    run_until_caught_up(writer, checkpoint)
    return latest_rows(spark, table, latest.schema, ["SessionKey"])


STREAMING_LATEST_WEATHER_SQL = """
SELECT SessionKey, Time, AirTemp, TrackTemp, Humidity, Rainfall, WindSpeed FROM (
  SELECT *, row_number() OVER (PARTITION BY SessionKey
                               ORDER BY Time DESC, AirTemp DESC NULLS LAST, TrackTemp DESC NULLS LAST,
                                        Humidity DESC NULLS LAST, Rainfall DESC NULLS LAST, WindSpeed DESC NULLS LAST) AS rn
  FROM weather WHERE Time IS NOT NULL)
WHERE rn = 1
"""
"""The latest reading of each session."""
