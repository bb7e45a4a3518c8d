"""Corners on a made-up track whose slow places are known, and on the stored weekends."""

import math

from pitwall.operators.corners import corner_speeds, find_corners, speed_steps
from pitwall.plans import track

SLOW = {30: 90.0, 50: 200.0, 120: 60.0, 160: 285.0}


def _speed(metre, slower=0.0):
    """300 km/h on straights, falling to each corner's speed within 15 steps of 10 m."""
    return min(300 - max(0.0, 1 - abs(metre / 10 - at - 0.5) / 15) * (300 - low) for at, low in SLOW.items()) - slower


def test_dips_of_enough_depth_are_corners(spark):
    samples = [(1, car, float(metre), 2000.0, _speed(metre, car)) for car in (1, 2) for metre in range(0, 2000, 5)]
    curves = spark.createDataFrame(samples, "track int, car int, distance double, total double, Speed double")
    steps = speed_steps(curves, ("track", "car"))
    corners = find_corners(steps.groupBy("track", "step").agg({"speed": "avg"}).toDF("track", "step", "speed"), ["track"])
    assert sorted((r.corner, r.apex) for r in corners.collect()) == [(1, 30), (2, 50), (3, 120)]
    speeds = {(r.car, r.corner): r for r in corner_speeds(steps, corners, ["track"], ["car"]).collect()}
    assert len(speeds) == 6
    for (car, corner), row in speeds.items():
        low = SLOW[(30, 50, 120)[corner - 1]] - car
        assert math.isclose(row.min_speed, low, abs_tol=5) and row.entry_speed > low + 20 and row.exit_speed > low + 20


def test_corners_of_stored_weekends(spark, sf_mid):
    rows = track.corner_speed_comparison(spark, sf_mid).collect()
    assert rows and len({(r.SessionKey, r.DriverNumber, r.corner) for r in rows}) == len(rows)
    assert all(r.min_speed <= min(r.entry_speed, r.exit_speed) and r.slower_kmh >= 0 for r in rows)
    best = {}
    for r in rows:
        best[r.SessionKey, r.corner] = max(best.get((r.SessionKey, r.corner), 0), r.min_speed)
    assert all(math.isclose(r.min_speed + r.slower_kmh, best[r.SessionKey, r.corner]) for r in rows)
