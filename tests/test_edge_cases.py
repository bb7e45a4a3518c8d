"""Hand-made laps and samples that pin down the stint, sector and lap rules on their edge cases.

Times are milliseconds on a made-up session clock; Compound, TyreLife and Team are held constant.
"""

import math

import pytest
from pyspark.sql import functions as F

from pitwall.operators import alignment, dedup
from pitwall.plans import telemetry_reports
from pitwall.schemas import CAR_DATA, LAPS

N = None

# DriverNumber, LapNumber, Time, LapTime, LapStartTime, S1, S2, S3, PitOutTime, PitInTime, Stint, StintLap
EDGE_LAPS = [
    (4, 1, 90, 90, 0, 30, 60, 90, N, N, 1, 1),  # no samples
    (4, 2, 90, N, 90, N, N, N, 90, N, 2, 1),  # ties lap 1 on Time
    (4, 3, N, N, N, N, N, N, N, N, 2, 2),  # nulls sort last
    (10, 1, 100, N, 0, N, 60, 100, 0, N, 2, 1),  # first stint is 2; no first cut point
    (10, 2, 190, 90, 100, 130, 160, 190, N, N, 2, 2),  # clean lap
    (10, 3, 300, 110, 190, 220, N, 300, N, 295, 2, 3),  # pit entry; no second cut point
    (10, 4, 500, N, 400, 430, 460, N, 400, N, 3, 1),  # no end
    (27, 1, 90, 90, 0, 30, 60, 90, N, N, 1, 1),  # null throttle samples
]

# CarNumber, SessionTime, Throttle, Brake, RPM, nGear
EDGE_SAMPLES = [
    (10, 10, 50.0, False, 9000.0, 3),
    (10, 80, 100.0, True, 11000.0, 5),  # past the second cut point, yet sector 1
    (10, 100, 95.0, False, 12000.0, 8),  # on a lap boundary; 95 is full throttle
    (10, 130, 0.0, True, 8000.0, 2),  # on the first cut point
    (10, 140, 4.0, False, 9000.0, 3),  # lift
    (10, 160, 5.0, False, 10000.0, 4),  # on the second cut point; 5 is not lift
    (10, 190, 0.0, False, 7000.0, 1),  # 0 over 0 gives infinity
    (10, 250, 60.0, True, 9000.0, 4),  # null sector
    (10, 300, 10.0, False, 5000.0, 1),  # on a lap's end, before a gap: dropped
    (10, 410, 70.0, False, 9000.0, 4),  # in a lap with no end: dropped
    (27, 0, N, True, 9000.0, 3),  # lift is false, not null
    (27, 10, 80.0, False, 11000.0, 5),  # shares a sector with a null
    (27, 30, N, False, 10000.0, 4),  # lift is null; the ratio is still infinite
    (99, 10, 50.0, False, 9000.0, 3),  # car with no laps: dropped
]

INF = math.inf
# DriverNumber, LapNumber, Sector, PitInLap, PitOutLap, PosPush, Throttle, ThrottleMax, Brake, BrakeMax, T2B, Lift, RPM, Gear, Weight
EXPECTED_SECTORS = [
    (10, 1, 1, False, True, False, 75, 0.5, 50, 0.5, 1.5, 0, 10000, 4, 2),
    (10, 2, 1, False, False, True, 95, 1, 0, 0, INF, 0, 12000, 8, 1),
    (10, 2, 2, False, False, True, 2, 0, 50, 0.5, 0.04, 0.5, 8500, 2.5, 2),
    (10, 2, 3, False, False, True, 5, 0, 0, 0, INF, 0, 10000, 4, 1),
    (10, 3, 1, True, False, False, 0, 0, 0, 0, INF, 1, 7000, 1, 1),
    (10, 3, N, True, False, False, 60, 0, 100, 1, 0.6, 0, 9000, 4, 1),
    (27, 1, 1, False, False, True, N, N, 50, 0.5, N, 0, 10000, 4, 2),
    (27, 1, 2, False, False, True, N, N, 0, 0, INF, N, 10000, 4, 1),
]

EXPECTED_LAPS = {
    (10, 1): (75, 0.5, 50, 0.5, 1.5, 0, 10000, 4),
    (10, 2): (26, 0.25, 25, 0.25, INF, 0.25, 9750, 4.25),
    (10, 3): (30, 0, 50, 0.5, INF, 0.5, 8000, 2.5),
    (27, 1): (N, N, 100 / 3, 1 / 3, N, N, 10000, 4),
}


@pytest.fixture(scope="module")
def edge_laps(spark):
    rows = [(1, *r[:10], "SOFT", 5, "TEAM_A") for r in EDGE_LAPS]
    schema = (
        "SessionKey long, DriverNumber int, LapNumber int, Time long, LapTime long, LapStartTime long, "
        "Sector1SessionTime long, Sector2SessionTime long, Sector3SessionTime long, PitOutTime long, "
        "PitInTime long, Compound string, TyreLife int, Team string"
    )
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def edge_samples(spark):
    rows = [(1, *r) for r in EDGE_SAMPLES]
    schema = "SessionKey long, CarNumber int, SessionTime long, Throttle double, Brake boolean, RPM double, nGear int"
    return alignment.scale_brake(spark.createDataFrame(rows, schema))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(b, float) and math.isinf(b):
        return a == b
    return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)


def test_global_position_on_a_hot_session_matches_a_plain_sort(spark):
    """One session holds most rows; null times, ties and many partitions must still number 1..n in order."""
    from pyspark.sql import functions as F

    from pitwall.operators.ordering import global_position

    rows = []
    for i in range(3000):
        session = 1 if i % 10 else 2 + i % 3  # session 1 is hot
        start = None if i % 97 == 0 else (i * 7919) % 5000
        rows.append((session, start, i % 11, i))
    df = spark.createDataFrame(rows, "SessionKey long, LapStartTime long, DriverNumber int, LapNumber int").repartition(7)
    order = [F.asc_nulls_last("SessionKey"), F.asc_nulls_last("LapStartTime"), F.asc_nulls_last("DriverNumber"),
             F.asc_nulls_last("LapNumber")]
    got = global_position(df, order).orderBy("position").collect()

    def key(r):
        return (r[0], r[1] is None, r[1] or 0, r[2], r[3])

    want = sorted(rows, key=key)
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    assert [(r.SessionKey, r.LapStartTime, r.DriverNumber, r.LapNumber) for r in got] == want


def test_asof_latest_across_small_chunks_matches_brute_force(spark):
    """Readings tied on time, null times and chunks with no readings, against a direct search."""
    import random

    from pitwall.operators.asof import asof_latest

    rnd = random.Random(3)
    readings = [(rnd.choice([1, 2, None]), rnd.choice([None] + list(range(0, 200, 3))), rnd.choice([None, 1.0, 2.0]))
                for _ in range(150)]
    rows = [(rnd.choice([1, 2, 3]), rnd.choice([None] + list(range(-5, 220))), i) for i in range(400)]
    r_df = spark.createDataFrame(readings, "SessionKey long, Time long, AirTemp double")
    l_df = spark.createDataFrame(rows, "SessionKey long, LapStartTime long, LapNumber int")
    got = {r.LapNumber: (r.AirTemp, r._r_time) for r in asof_latest(
        l_df, r_df, keys=["SessionKey"], row_time="LapStartTime", reading_time="Time",
        reading_columns=["AirTemp"], prefer=["AirTemp"], chunk=7,
    ).collect()}

    def latest(session, t):
        if t is None:
            return (None, None)
        cands = [r for r in readings if r[0] == session and r[1] is not None and r[1] <= t]
        if not cands:
            return (None, None)
        best = max(cands, key=lambda r: (r[1], r[2] is not None, r[2] or 0.0))
        return (best[2], best[1])

    assert len(got) == len(rows)
    for session, t, lap in rows:
        assert got[lap] == latest(session, t), (session, t, lap)


def test_interval_join_matches_brute_force_over_many_bins(spark):
    """Overlapping laps, null and empty spans, samples on boundaries: every containing lap, once each."""
    import random

    rnd = random.Random(11)
    laps = []
    for i in range(120):
        start = rnd.choice([None] + list(range(0, 300)))
        end = None if rnd.random() < 0.05 else (start or 0) + rnd.choice([0, 1, 5, 20, 60, 1_700_000_000_000])
        laps.append((rnd.choice([1, 2]), rnd.choice([4, 7]), i, start, end))
    samples = [(rnd.choice([1, 2]), rnd.choice([4, 7, 9]), rnd.choice([None, 10**6, 10**12] + list(range(-3, 380))), float(j))
               for j in range(600)]
    lap_df = spark.createDataFrame(
        laps, "SessionKey long, DriverNumber int, LapNumber int, LapStartTime long, Sector3SessionTime long"
    )
    sample_df = spark.createDataFrame(samples, "SessionKey long, CarNumber int, SessionTime long, Throttle double")
    got = sorted(
        (r.LapNumber, r.Throttle)
        for r in alignment.lap_telemetry(
            lap_df, sample_df, lap_columns=("DriverNumber", "LapNumber", "LapStartTime", "Sector3SessionTime"),
            sample_columns=("Throttle",), bin_ms=7,
        ).collect()
    )
    want = sorted(
        (lap, th)
        for (s, d, lap, start, end) in laps
        for (ss, car, t, th) in samples
        if s == ss and d == car and None not in (start, end, t) and start <= t < end
    )
    assert got == want


def test_partitions_follow_the_number_of_samples(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_PART", 10)
    samples = spark.range(1000).selectExpr("id % 2 AS SessionKey", "id % 3 AS CarNumber", "id * 60000 AS SessionTime")
    placed = alignment.place_samples(samples).distinct()
    sizes = [r["count"] for r in placed.withColumn("part", F.spark_partition_id()).groupBy("part").count().collect()]
    assert sum(sizes) == 1000 and len(sizes) > 50 and max(sizes) < 50


def test_coverage_finds_gaps_within_and_between_time_bins(spark, tmp_path):
    """Made-up samples: one lap's longest silence lies across two empty minutes, another's within one minute."""
    laps = [
        {"SessionKey": 1, "DriverNumber": 7, "LapNumber": n, "LapStartTime": start, "Sector3SessionTime": end}
        for n, start, end in ((1, 0, 300_000), (2, 300_000, 360_000), (3, 360_000, 400_000))
    ]
    times = [1_000, 59_000, 59_000, 200_000, 290_000, 310_000, 350_000]
    samples = [{"SessionKey": 1, "CarNumber": 7, "SessionTime": t} for t in times]
    spark.createDataFrame(laps, LAPS).write.parquet(str(tmp_path / "laps.parquet"))
    spark.createDataFrame(samples, CAR_DATA).write.parquet(str(tmp_path / "car_data.parquet"))
    rows = telemetry_reports.telemetry_coverage(spark, str(tmp_path)).collect()
    assert {r.LapNumber: (r.samples, r.max_gap_ms) for r in rows} == {1: (4, 141_000), 2: (2, 40_000), 3: (0, 40_000)}
