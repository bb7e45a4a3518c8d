"""Stored job results: selections side by side, and sessions that left the input."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.plans import ingest, laps, telemetry
from pitwall.session import dataset_store


def _sessions(df) -> set:
    return {row[0] for row in df.select("SessionKey").distinct().collect()}


def _two_sessions_then_one(spark, source, folder, table):
    """Store ``table`` with its sessions under two keys each, then with the first key only."""
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    again = rows.withColumn("SessionKey", (F.col("SessionKey") + 1_000_000).cast("long"))
    for version in (rows.unionByName(again), rows):
        version.write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
        yield _sessions(version)


def test_two_driver_selections_can_be_read_side_by_side(spark, sf_small):
    first = telemetry.driver_sector_lap_summary(spark, sf_small, drivers=[7, "10"])
    expected = first.count()
    second = telemetry.driver_sector_lap_summary(spark, sf_small, drivers=[44])
    assert expected > 0 and first.count() == expected
    assert {row[0] for row in first.select("DriverNumber").distinct().collect()} <= {7, 10}
    assert {row[0] for row in second.select("DriverNumber").distinct().collect()} <= {44}


def test_stint_table_forgets_sessions_that_left_the_laps(spark, sf_small, tmp_path):
    for present in _two_sessions_then_one(spark, sf_small, tmp_path, "laps"):
        assert _sessions(laps.stint_table(spark, str(tmp_path))) == present


def test_feed_ingest_empties_sessions_that_land_nothing(spark, sf_small, tmp_path):
    for present in _two_sessions_then_one(spark, sf_small, tmp_path, "feed_pages"):
        ingest.session_feed_ingest(spark, str(tmp_path))
        landed = spark.read.parquet(dataset_store(spark, str(tmp_path), "session_feed_ingest", "laps"))
        assert _sessions(landed) == present
