"""Telemetry reports against reference SQL run by DuckDB on the same tables."""

import pytest

from pitwall.plans import telemetry_reports as R
from tests.conftest import assert_matches_sql, oracle_frame

CASES = [
    (R.speed_trap, R.SPEED_TRAP_SQL),
    (R.brake_zone_count, R.BRAKE_ZONE_COUNT_SQL),
    (R.telemetry_coverage, R.TELEMETRY_COVERAGE_SQL),
    (R.samples_outside_laps, R.SAMPLES_OUTSIDE_LAPS_SQL),
    (R.telemetry_per_second, R.TELEMETRY_PER_SECOND_SQL),
    (R.gear_usage, R.GEAR_USAGE_SQL),
    (R.late_sample_report, R.LATE_SAMPLE_REPORT_SQL),
    (R.normalize_samples, R.NORMALIZE_SAMPLES_SQL),
    (R.telemetry_sample_validation, R.TELEMETRY_SAMPLE_VALIDATION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_mid(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, sf_odd, job, sql):
    assert_matches_sql(job(spark, sf_odd), sf_odd, sql)


def test_approx_distinct_cars_within_five_percent(spark, sf_mid):
    got = {r["Year"]: r for r in R.approx_distinct_cars(spark, sf_mid).collect()}
    exact = oracle_frame(
        sf_mid,
        "SELECT Year, count(DISTINCT CarNumber) AS cars, count(DISTINCT (SessionKey, CarNumber)) AS car_sessions "
        "FROM car_data GROUP BY Year",
    )
    assert set(got) == set(int(y) for y in exact["Year"])
    for _, row in exact.iterrows():
        g = got[int(row["Year"])]
        assert abs(g["cars"] - row["cars"]) <= 0.05 * row["cars"]
        assert abs(g["car_sessions"] - row["car_sessions"]) <= 0.05 * row["car_sessions"]
