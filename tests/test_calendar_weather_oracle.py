"""Calendar and weather jobs against reference SQL run by DuckDB on the same tables."""

import os

import pytest

from pitwall.plans import calendar as C
from pitwall.plans import weather as W
from tests.conftest import assert_matches_sql, data_root

CASES = [
    (C.calendar_localisation, C.CALENDAR_LOCALISATION_SQL),
    (C.session_localisation, C.SESSION_LOCALISATION_SQL),
    (C.session_overview, C.SESSION_OVERVIEW_SQL),
    (W.weather_session_summary, W.WEATHER_SESSION_SUMMARY_SQL),
    (W.weather_gaps, W.WEATHER_GAPS_SQL),
    (W.lap_weather_asof, W.LAP_WEATHER_ASOF_SQL),
    (W.lap_weather_effect, W.LAP_WEATHER_EFFECT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_mid(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, sf_odd, job, sql):
    assert_matches_sql(job(spark, sf_odd), sf_odd, sql)


def test_weather_effect_over_several_sessions(spark):
    """The larger tables hold several sessions, each fitted on its own."""
    big = os.path.join(data_root(), "sf0.1")
    assert_matches_sql(W.lap_weather_effect(spark, big), big, W.LAP_WEATHER_EFFECT_SQL)


def test_weather_effect_recovers_a_known_slope(spark, tmp_path):
    """Lap time = driver offset + 1000 ms per degree: the within-driver slope is 1000 ms.

    The faster driver only runs while the track is cool, which would bias a fit that pooled drivers.
    """
    readings = [(1, t * 60_000, 25.0, 30.0 + 0.5 * t) for t in range(60)]
    laps = []
    for i in range(40):
        start = 30_000 + i * 85_000
        temp = 30.0 + 0.5 * (start // 60_000)
        laps.append((1, 44, i + 1, start, int(80_000 + 1000 * temp), True, None, None))
        if temp < 40.0:
            laps.append((1, 16, i + 1, start + 5_000, int(78_000 + 1000 * (30.0 + 0.5 * ((start + 5_000) // 60_000))),
                         True, None, None))
    laps.append((1, 44, 99, 10_000, 95_000, True, 10_000, None))  # a pit-exit lap: left out
    spark.createDataFrame(readings, "SessionKey long, Time long, AirTemp double, TrackTemp double") \
        .write.parquet(str(tmp_path / "weather.parquet"))
    spark.createDataFrame(
        laps,
        "SessionKey long, DriverNumber int, LapNumber int, LapStartTime long, LapTime long, IsAccurate boolean, "
        "PitOutTime long, PitInTime long",
    ).write.parquet(str(tmp_path / "laps.parquet"))
    row = W.lap_weather_effect(spark, str(tmp_path)).collect()
    assert len(row) == 1
    assert row[0].drivers == 2 and row[0].laps == len(laps) - 1
    assert abs(row[0].slope_ms_per_degree - 1000.0) < 1e-6
