"""Corners of a track, found as places where cars are slow, and speeds through them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = 200
"""Equal steps of lap distance at which speeds are compared."""
REACH = 6
"""Steps before and after a corner's slowest point that belong to it."""
LEAST_DROP = 0.1
"""A corner's slowest point is at least this share slower than the fastest point within reach, before or after it."""


def speed_steps(curves: DataFrame, keys, steps: int = STEPS) -> DataFrame:
    """Mean ``speed`` by ``step`` of distance, from 0 to ``steps`` - 1, for the samples of each of ``keys``."""
    step = F.least(F.floor(F.col("distance") / F.col("total") * steps), F.lit(steps - 1)).cast("int")
    return curves.groupBy(*keys, step.alias("step")).agg(F.avg("Speed").alias("speed"))


def find_corners(profile: DataFrame, track, reach: int = REACH, least_drop: float = LEAST_DROP) -> DataFrame:
    """Corners of every track from its speeds by step: ``corner`` from 1 and the slowest step, ``apex``.

    An apex is slower than the steps before it and no faster than those after
    it, within reach, and clearly slower than the fastest of them on each side.
    The windows hold one track's steps.
    """
    along = Window.partitionBy(*track).orderBy("step")
    before, after = along.rangeBetween(-reach, -1), along.rangeBetween(1, reach)
    slowest = (F.col("speed") < F.min("speed").over(before)) & (F.col("speed") <= F.min("speed").over(after))
    fast = F.least(F.max("speed").over(before), F.max("speed").over(after))
    apexes = profile.withColumn("apex", slowest & (F.col("speed") <= (1 - least_drop) * fast)).where("apex")
    return apexes.select(*track, F.row_number().over(along).cast("int").alias("corner"), F.col("step").alias("apex"))


def corner_speeds(lap_steps: DataFrame, corners: DataFrame, track, lap, reach: int = REACH) -> DataFrame:
    """Each lap's fastest speed into every corner, slowest speed in it and fastest speed out of it."""
    near = lap_steps.join(F.broadcast(corners), list(track)).where(F.abs(F.col("step") - F.col("apex")) <= reach)
    lowest = near.withColumn("slowest", F.min(F.struct("speed", "step")).over(Window.partitionBy(*lap, "corner")))
    side = lambda inside: F.max(F.when(inside, F.col("speed")))
    return lowest.groupBy(*track, *lap, "corner", "apex").agg(
        side(F.col("step") <= F.col("slowest.step")).alias("entry_speed"),
        F.min("speed").alias("min_speed"),
        side(F.col("step") >= F.col("slowest.step")).alias("exit_speed"),
    )
