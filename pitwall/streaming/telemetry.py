"""Streaming telemetry: lap matching, sector summaries and per-minute windows as samples arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import alignment, metrics
from pitwall.plans import inputs
from pitwall.plans import telemetry as telemetry_plans
from pitwall.schemas import CAR_DATA
from pitwall.sources import tables
from pitwall.sources.store import write_sessions
from pitwall.streaming.common import (
    add_updates, job_dirs, land_rows, latest_rows, read_stream, read_table_or_none, run_until_caught_up, stored_updates,
)

LAP_TELEMETRY_COLUMNS = [
    "SessionKey", "DriverNumber", "LapNumber", "SessionTime", "Throttle", "Brake", "RPM", "nGear",
]


def streaming_lap_telemetry(spark: SparkSession, data_dir: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Match streamed car samples to laps (a static table) and add the matched rows to a table, each once."""
    table, _ = job_dirs(spark, data_dir, "streaming_lap_telemetry")
    laps = inputs.clean_laps(spark, data_dir)
    match = lambda samples: alignment.lap_telemetry(laps, alignment.scale_brake(samples)).select(*LAP_TELEMETRY_COLUMNS)

    def add(stored: DataFrame, batch_id: int) -> None:
        new = match(stored.where(F.col("batch") == batch_id))
        write_sessions(new.withColumn("batch", F.lit(batch_id).cast("long")), table, ("SessionKey", "batch"))

    land_rows(spark, data_dir, "streaming_lap_telemetry", "car_data", CAR_DATA, add, files_per_batch)
    return _result(spark, table, match(tables.car_data(spark, data_dir)).schema)


def _result(spark: SparkSession, table: str, schema) -> DataFrame:
    stored = read_table_or_none(spark, table, schema)
    return spark.createDataFrame([], schema) if stored is None else stored.select(*schema.fieldNames())


STREAMED_SECTOR_COLUMNS = [
    "SessionKey", "DriverNumber", "LapNumber", "Sector", "SectorMeanThrottle", "SectorMeanBrake",
    "SectorMeanT2B", "SectorPropLift", "SectorMeanRPM", "SectorWeight", "PosPush",
]


def streaming_sector_summary(spark: SparkSession, data_dir: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Keep the sector summary current as samples stream in.

    After every micro-batch the sessions that it brought samples for are
    summarised anew from their stored samples.
    """
    table, _ = job_dirs(spark, data_dir, "streaming_sector_summary")
    laps = inputs.clean_laps(spark, data_dir)
    summarise = lambda samples: metrics.sector_summary(
        alignment.label_sectors(alignment.lap_telemetry(laps, alignment.scale_brake(samples)))
    )

    def renew(stored: DataFrame, batch_id: int) -> None:
        write_sessions(summarise(stored), table)

    land_rows(spark, data_dir, "streaming_sector_summary", "car_data", CAR_DATA, renew, files_per_batch)
    return _result(spark, table, summarise(tables.car_data(spark, data_dir)).schema).select(*STREAMED_SECTOR_COLUMNS)


WINDOW = "1 minute"
LATE_LIMIT = "30 minutes"
WINDOW_KEYS = ["SessionKey", "CarNumber", "window_start"]


def sample_windows(samples: DataFrame) -> DataFrame:
    """Per car, one-minute windows of repeat-free samples."""
    return samples.groupBy("SessionKey", "CarNumber", F.window("Date", WINDOW)).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("Throttle").alias("mean_throttle"),
        F.avg("Speed").alias("mean_speed"),
    ).select(
        "SessionKey", "CarNumber", F.col("window.start").alias("window_start"),
        "samples", "mean_throttle", "mean_speed",
    )


def streaming_sample_windows(
    spark: SparkSession, data_dir: str, *, late_limit: str = LATE_LIMIT, files_per_batch: int | None = None
) -> DataFrame:
    """Per car, one-minute event-time windows of sample counts and mean throttle and speed.

    The watermark lies ``late_limit`` behind the newest sample time of the
    micro-batches before; samples older than it are dropped.  It bounds what
    is kept between micro-batches for the repeat check and the open windows:
    a table of the samples since the watermark's minute, so memory does not
    grow with a micro-batch.  Each micro-batch's changed windows stand in for
    their older versions.
    """
    table, checkpoint = job_dirs(spark, data_dir, "streaming_sample_windows")
    recent = f"{table}_recent"
    names = CAR_DATA.fieldNames()
    newest_of = lambda samples: samples.agg(F.unix_micros(F.max("Date"))).first()[0]
    watermark = lambda newest: F.timestamp_micros(F.lit(newest)) - F.expr(f"INTERVAL {late_limit}")

    def merge(batch: DataFrame, batch_id: int) -> None:
        samples = batch.select(*names)
        stored = stored_updates(batch.sparkSession, recent, CAR_DATA)
        earlier = None if stored is None else stored.where(F.col("batch") < batch_id)
        last = None if stored is None else earlier.agg(F.max("batch")).first()[0]
        if last is not None:
            kept = earlier.where(F.col("batch") == last).select(*names)
            samples = samples.where(F.col("Date") >= watermark(newest_of(kept))).unionByName(kept)
        add_updates(table, sample_windows(alignment.place_samples(samples).distinct()), batch_id)
        newest = newest_of(samples)
        if newest is not None:
            open_since = F.date_trunc("minute", watermark(newest))
            add_updates(recent, samples.where(F.col("Date") >= open_since).distinct(), batch_id)

    stream = read_stream(spark, data_dir, "car_data", CAR_DATA, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    return latest_rows(spark, table, sample_windows(tables.car_data(spark, data_dir)).schema, WINDOW_KEYS)


STREAMING_SAMPLE_WINDOWS_SQL = """
SELECT SessionKey, CarNumber, time_bucket(INTERVAL 1 minute, Date, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS samples, avg(Throttle) AS mean_throttle, avg(Speed) AS mean_speed
FROM (SELECT DISTINCT * FROM car_data) GROUP BY SessionKey, CarNumber, window_start
"""
"""Per-car one-minute windows of the whole stream (read as one batch nothing is late)."""

STREAMING_LAP_TELEMETRY_SQL = (
    "SELECT SessionKey, DriverNumber, LapNumber, SessionTime, Throttle, Brake, RPM, nGear FROM ("
    + telemetry_plans.LAP_TELEMETRY_SQL
    + ") t"
)
"""Streamed lap telemetry ends equal to the batch lap telemetry."""

STREAMING_SECTOR_SUMMARY_SQL = (
    "SELECT " + ", ".join(STREAMED_SECTOR_COLUMNS) + " FROM (" + telemetry_plans.SECTOR_SUMMARY_SQL + ") s"
)
"""The streamed sector summary ends equal to the batch sector summary."""
