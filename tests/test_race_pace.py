"""The race pace model on lap times made from known values, and traffic losses against direct counting."""

import os
import random
from collections import defaultdict

import duckdb
import pytest

from pitwall.plans import races
from tests.conftest import data_root


@pytest.fixture
def made_race(spark, tmp_path):
    """Laps of one made-up race whose times follow the model exactly, and one race that is too short for it."""
    pick = random.Random(4)
    wear, compound = {"SOFT": 90.0, "MEDIUM": 50.0, "HARD": 20.0}, {"SOFT": -600.0, "MEDIUM": 100.0, "HARD": 500.0}
    rows = []
    for session, cars, laps in ((1, (4, 10, 27), 30), (2, (4,), 3)):
        for driver in cars:
            for lap in range(1, laps + 1):
                name, age = pick.choice(list(wear)), pick.randrange(1, 20)
                time = round(90_000 + 10 * driver + compound[name] + wear[name] * age - 15 * lap)
                rows.append((session, "R", driver, lap, time, lap * 95_000 + driver, (lap - 1) * 95_000 + driver, None, None, f"{name.lower()} ", age, True))
    schema = (
        "SessionKey long, Session string, DriverNumber int, LapNumber int, LapTime long, Time long, LapStartTime long, "
        "PitInTime long, PitOutTime long, Compound string, TyreLife int, IsAccurate boolean"
    )
    frame = spark.createDataFrame(rows, schema)
    frame.union(frame.limit(5)).write.parquet(str(tmp_path / "weekend_laps.parquet"))
    return str(tmp_path)


def test_known_values_are_found(spark, made_race):
    got = {(r.SessionKey, r.term, r.name): (r.value_ms, r.laps) for r in races.race_pace_model(spark, made_race).collect()}
    value = lambda *key: pytest.approx(got[(1, *key)][0], abs=1e-4)
    assert {k[0] for k in got} == {1} and len(got) == 3 + 3 + 3 + 1
    assert value("driver", "27") == 90_270 and value("driver", "4") == 90_040
    assert value("compound", "SOFT") == -600 and value("compound", "HARD") == 500
    assert value("wear", "MEDIUM") == 50 and value("trend", "race") == -15
    assert got[(1, "trend", "race")][1] == 87 and got[(1, "driver", "10")][1] == 29


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_traffic_losses_match_direct_counting(spark, folder):
    data = os.path.join(data_root(), folder)
    model = {(r.SessionKey, r.term, r.name): r.value_ms for r in races.race_pace_model(spark, data).collect()}
    laps = duckdb.sql(
        f"""SELECT DISTINCT SessionKey, DriverNumber, LapNumber, LapTime, LapStartTime, Time, upper(trim(Compound)), TyreLife,
            PitInTime IS NULL AND PitOutTime IS NULL AND coalesce(IsAccurate, false) AND LapTime IS NOT NULL AND LapNumber > 1
            FROM read_parquet('{data}/weekend_laps.parquet') WHERE Session = 'R'"""
    ).fetchall()
    losses = defaultdict(list)
    for session, driver, number, time, start, _, compound, age, clean in laps:
        if clean and age is not None and compound not in (None, "UNKNOWN") and (session, "trend", "race") in model:
            value = lambda term, name: model[session, term, name]
            expected = value("driver", str(driver)) + value("compound", compound) + value("wear", compound) * age + value("trend", "race") * number
            ended = [other[5] for other in laps if other[0] == session and other[1] != driver and other[5] <= start]
            losses[session, (start - max(ended)) // 1000 if ended else None].append(time - expected)
    got = {(r.SessionKey, r.gap_s): (r.laps, r.mean_loss_ms) for r in races.traffic_cost(spark, data).collect()}
    assert got and got == {k: (len(v), pytest.approx(sum(v) / len(v), abs=0.0011)) for k, v in losses.items()}
