"""Where on the track a car is: distance along a lap from speed, and times at equal shares of it.

Laps of one track differ in duration but not in length, so drivers are
compared at equal shares of lap distance.  Each lap's distance is the running
sum of speed over time; the time at a share is read from that curve backwards.
All windows run over the samples of one lap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.alignment import lap_telemetry

LAP = ("SessionKey", "DriverNumber", "LapNumber")
BOUNDS = ("LapStartTime", "Sector3SessionTime")


def speed_samples(samples: DataFrame) -> DataFrame:
    """One ``Speed`` per session, car and time: the mean of the known speeds of samples at that time."""
    known = samples.where(F.col("Speed").isNotNull())
    return known.groupBy("SessionKey", "CarNumber", "SessionTime").agg(F.avg("Speed").alias("Speed"))


def distance_curves(laps: DataFrame, speeds: DataFrame, lap_columns=()) -> DataFrame:
    """The samples of every lap with the ``distance`` driven since the lap's first sample, in metres.

    Each sample adds its speed times the time since the sample before, whose
    time and distance are kept as ``before_time`` and ``before`` (null on the
    first).  ``total`` is the lap's distance; laps without any are left out.
    """
    columns = ("DriverNumber", "LapNumber", *BOUNDS, *lap_columns)
    matched = lap_telemetry(laps, speeds, lap_columns=columns, sample_columns=("Speed",))
    lap = Window.partitionBy(*LAP)
    order = lap.orderBy("SessionTime")
    steps = matched.withColumn("before_time", F.lag("SessionTime").over(order)).withColumn(
        "step", F.coalesce(F.col("Speed") * (F.col("SessionTime") - F.col("before_time")) / 3600.0, F.lit(0.0))
    )
    driven = steps.withColumn("distance", F.sum("step").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        driven.withColumn("before", F.lag("distance").over(order))
        .withColumn("total", F.max("distance").over(lap))
        .where("total > 0")
        .drop("step")
    )


def times_at_shares(curves: DataFrame, shares: int = 100, keep=()) -> DataFrame:
    """For every lap and ``share`` from 0 to ``shares``: that share of its distance and when it was first reached.

    Returns the lap key, ``keep`` columns, ``share``, ``distance_m`` and
    ``elapsed_ms`` since the lap's start, interpolated between samples.  A
    sample yields the shares that lie between the sample before and itself,
    so a lap's curve is read once, whatever the number of shares.
    """
    share_of = lambda distance: F.col(distance) / F.col("total") * shares
    first = F.greatest(F.floor(share_of("before")) - 1, F.lit(0))
    last = F.least(F.ceil(share_of("distance")) + 1, F.lit(shares))
    passed = F.when(F.col("before").isNull(), F.array(F.lit(0).cast("long"))).when(F.col("distance") > F.col("before"), F.sequence(first, last))
    at = F.when(F.col("share") == shares, F.col("total")).otherwise(F.least("total", F.col("share") * F.col("total") / shares))
    part = (F.col("distance_m") - F.col("before")) / (F.col("distance") - F.col("before"))
    time = F.when(F.col("before").isNull(), F.col("SessionTime").cast("double")).otherwise(
        F.col("before_time") + part * (F.col("SessionTime") - F.col("before_time"))
    )
    return (
        curves.withColumn("share", F.explode(passed))
        .withColumn("distance_m", at)
        .where(F.col("before").isNull() | ((F.col("distance_m") > F.col("before")) & (F.col("distance_m") <= F.col("distance"))))
        .select(*LAP, *keep, F.col("share").cast("int").alias("share"), "distance_m", (time - F.col("LapStartTime")).alias("elapsed_ms"))
    )
