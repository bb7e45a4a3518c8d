"""Lap timing jobs against reference SQL run by DuckDB on the same tables."""

import os

import pytest

from pitwall.plans import laps as L
from pitwall.schemas import LAPS
from tests.conftest import assert_matches_sql, data_root

CASES = [
    (L.stint_table, L.STINT_TABLE_SQL),
    (L.stint_pace, L.STINT_PACE_SQL),
    (L.driver_pace_timeline, L.DRIVER_PACE_TIMELINE_SQL),
    (L.non_pit_laps, L.NON_PIT_LAPS_SQL),
    (L.driver_laps, L.DRIVER_LAPS_SQL),
    (L.driver_list, L.DRIVER_LIST_SQL),
    (L.ordered_laps, L.ORDERED_LAPS_SQL),
    (L.normalize_laps, L.NORMALIZE_LAPS_SQL),
    (L.best_lap_per_driver, L.BEST_LAP_PER_DRIVER_SQL),
    (L.session_pace_ranking, L.SESSION_PACE_RANKING_SQL),
    (L.theoretical_best_lap, L.THEORETICAL_BEST_LAP_SQL),
    (L.pit_stop_durations, L.PIT_STOP_DURATIONS_SQL),
    (L.stint_summary, L.STINT_SUMMARY_SQL),
    (L.tyre_degradation, L.TYRE_DEGRADATION_SQL),
    (L.compound_cleanup, L.COMPOUND_CLEANUP_SQL),
    (L.lap_timing_validation, L.LAP_TIMING_VALIDATION_SQL),
    (L.driver_season_summary, L.DRIVER_SEASON_SUMMARY_SQL),
    (L.lap_positions, L.LAP_POSITIONS_SQL),
    (L.sector_time_loss, L.SECTOR_TIME_LOSS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_mid(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, sf_odd, job, sql):
    assert_matches_sql(job(spark, sf_odd), sf_odd, sql)


def test_lap_positions_over_races(spark):
    """The larger tables hold races, where every lap number has a running order."""
    big = os.path.join(data_root(), "sf0.1")
    result = L.lap_positions(spark, big)
    assert result.count() > 0
    assert_matches_sql(result, big, L.LAP_POSITIONS_SQL)


def test_stints_of_constant_tyre_age_or_lap_time_have_no_fit(spark, tmp_path):
    """Made-up laps: tyre age stands still for driver 1, lap time for driver 2, neither for driver 3."""
    ages_and_times = {1: [(5, 90), (5, 91), (5, 92)], 2: [(1, 90), (2, 90), (3, 90)], 3: [(1, 90), (2, 92), (3, 94)]}
    rows = [
        {"SessionKey": 1, "DriverNumber": driver, "LapNumber": n, "Time": 100 * n, "LapTime": time, "TyreLife": age, "IsAccurate": True}
        for driver, laps in ages_and_times.items() for n, (age, time) in enumerate(laps, 1)
    ]
    spark.createDataFrame(rows, LAPS).write.parquet(str(tmp_path / "laps.parquet"))
    fits = L.tyre_degradation(spark, str(tmp_path)).collect()
    assert {f.DriverNumber: (f.n, f.slope_ms_per_lap, f.intercept_ms, f.r2) for f in fits} == {
        1: (3, None, None, None), 2: (3, 0.0, 90.0, None), 3: (3, 2.0, 88.0, pytest.approx(1.0)),
    }
