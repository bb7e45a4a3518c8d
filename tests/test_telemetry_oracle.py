"""The lap-aligned telemetry chain against reference SQL run by DuckDB on the same tables."""

import pytest

from pitwall.plans import telemetry as T
from tests.conftest import assert_matches_sql

CASES = [
    (T.lap_telemetry, T.LAP_TELEMETRY_SQL),
    (T.sector_telemetry, T.SECTOR_TELEMETRY_SQL),
    (T.sector_summary, T.SECTOR_SUMMARY_SQL),
    (T.lap_summary, T.LAP_SUMMARY_SQL),
    (T.driver_sector_lap_summary, T.DRIVER_SECTOR_LAP_SUMMARY_SQL),
    (T.driver_sector_analysis, T.DRIVER_SECTOR_ANALYSIS_SQL),
    (T.stint_telemetry_summary, T.STINT_TELEMETRY_SUMMARY_SQL),
    (T.fastest_lap_telemetry, T.FASTEST_LAP_TELEMETRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_mid(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, sf_odd, job, sql):
    assert_matches_sql(job(spark, sf_odd), sf_odd, sql)


def test_fastest_lap_distance_starts_at_zero_and_never_falls(spark, sf_odd):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    lap = Window.partitionBy("SessionKey", "DriverNumber", "LapNumber")
    df = T.fastest_lap_telemetry(spark, sf_odd)
    ordered = lap.orderBy("SessionTime", F.asc_nulls_first("Speed"))
    checked = df.select(
        (F.col("distance_m") - F.lag("distance_m").over(ordered)).alias("rise"),
        F.min("distance_m").over(lap).alias("first"),
    )
    assert checked.where(F.col("rise") < 0).count() == 0
    assert checked.where(F.col("first") != 0).count() == 0
    assert df.select("SessionKey", "DriverNumber").distinct().count() == df.select(
        "SessionKey", "DriverNumber", "LapNumber").distinct().count()
