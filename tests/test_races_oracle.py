"""Jobs over race weekends against reference SQL run by DuckDB on the same tables."""

import os

import pytest

from pitwall.plans import ingest, races, weekends
from tests.conftest import assert_matches_sql, data_root

CASES = [
    (races.pit_rejoin_forecast, races.PIT_REJOIN_FORECAST_SQL),
    (races.undercut_outcomes, races.UNDERCUT_OUTCOMES_SQL),
    (races.overtakes, races.OVERTAKES_SQL),
    (races.pit_strategy_search, races.PIT_STRATEGY_SEARCH_SQL),
    (weekends.weekend_form, weekends.WEEKEND_FORM_SQL),
    (weekends.teammate_head_to_head, weekends.TEAMMATE_HEAD_TO_HEAD_SQL),
    (ingest.lap_feed_reconciliation, ingest.LAP_FEED_RECONCILIATION_SQL),
]
IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, sf_odd, job, sql):
    assert_matches_sql(job(spark, sf_odd), sf_odd, sql)


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] is not races.pit_strategy_search], ids=[i for i in IDS if i != "pit_strategy_search"])
def test_matches_sql_with_longer_races(spark, job, sql):
    big = os.path.join(data_root(), "sf0.1")
    result = job(spark, big)
    assert_matches_sql(result, big, sql)
