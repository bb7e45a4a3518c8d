"""Telemetry packets and comparisons along the lap, against reference SQL run by DuckDB."""

import pytest

from pitwall.plans import track
from tests.conftest import assert_matches_sql

CASES = [
    (track.telemetry_packet_ingest, track.TELEMETRY_PACKET_INGEST_SQL),
    (track.lap_delta_trace, track.LAP_DELTA_TRACE_SQL),
    (track.track_dominance, track.TRACK_DOMINANCE_SQL),
]
IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, sf_odd, job, sql):
    assert_matches_sql(job(spark, sf_odd), sf_odd, sql)
