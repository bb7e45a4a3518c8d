"""Debriefs of race weekends and seasons: form from practice to race, and teammates against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.dedup import distinct_rows
from pitwall.plans.laps import clean_lap, valid_lap
from pitwall.sources import tables

PRACTICE = ("FP1", "FP2", "FP3")
WEEKEND = ("Year", "Event")


def _ahead(*order: Column) -> Column:
    """1 plus the drivers of the weekend strictly ahead in ``order``; drivers without a value don't count."""
    return F.rank().over(Window.partitionBy(*WEEKEND).orderBy(*order)).cast("int")


def weekend_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race weekend and driver: gaps to the fastest in practice, qualifying and race pace, and places won or lost.

    All values come from one aggregation by weekend and driver; the windows
    after it hold one row per driver.  Values without laps are null.
    """
    laps = distinct_rows(tables.read_table(spark, data_dir, "weekend_laps"))
    race = F.col("Session") == "R"
    best = lambda sessions: F.min(F.when(F.col("Session").isin(*sessions) & valid_lap(), F.col("LapTime")))
    drivers = laps.groupBy(*WEEKEND, "DriverNumber").agg(
        best(PRACTICE).alias("practice"),
        best(["Q"]).alias("qualifying"),
        F.median(F.when(race & clean_lap(), F.col("LapTime"))).alias("race"),
        F.min(F.when(race, F.struct((-F.col("LapNumber")).alias("laps"), "Time"))).alias("finish"),
    )
    weekend = Window.partitionBy(*WEEKEND)
    gap = lambda name: (F.col(name) - F.min(name).over(weekend)).alias(f"{name}_gap_ms")
    ranked = drivers.select(
        *WEEKEND, "DriverNumber", gap("practice"), gap("qualifying"), gap("race"),
        F.when(F.col("qualifying").isNotNull(), _ahead(F.asc_nulls_last("qualifying"))).alias("qualifying_rank"),
        F.when(F.col("finish").isNotNull(), _ahead(F.asc_nulls_last("finish"))).alias("finish_rank"),
    )
    return ranked.withColumn("places_gained", F.col("qualifying_rank") - F.col("finish_rank"))


WEEKEND_FORM_SQL = """
WITH l AS (SELECT DISTINCT * FROM weekend_laps),
b AS (
  SELECT Year, Event, DriverNumber,
         min(LapTime) FILTER (Session IN ('FP1', 'FP2', 'FP3') AND LapTime > 0 AND IsAccurate) AS p,
         min(LapTime) FILTER (Session = 'Q' AND LapTime > 0 AND IsAccurate) AS q,
         median(LapTime) FILTER (Session = 'R' AND PitInTime IS NULL AND PitOutTime IS NULL AND IsAccurate) AS r,
         max(LapNumber) FILTER (Session = 'R') AS n, arg_max(Time, LapNumber) FILTER (Session = 'R') AS t
  FROM l GROUP BY ALL),
g AS (
  SELECT b.Year, b.Event, b.DriverNumber, b.p - min(b.p) OVER w AS practice_gap_ms, b.q - min(b.q) OVER w AS qualifying_gap_ms,
         b.r - min(b.r) OVER w AS race_gap_ms,
         CASE WHEN b.q IS NOT NULL THEN (SELECT 1 + count(*) FROM b o WHERE o.Year = b.Year AND o.Event = b.Event AND o.q < b.q) END AS qr,
         CASE WHEN b.n IS NOT NULL THEN (SELECT 1 + count(*) FROM b o WHERE o.Year = b.Year AND o.Event = b.Event
                                         AND (o.n > b.n OR (o.n = b.n AND o.t < b.t))) END AS fr
  FROM b WINDOW w AS (PARTITION BY b.Year, b.Event))
SELECT Year, Event, DriverNumber, practice_gap_ms, qualifying_gap_ms, race_gap_ms, CAST(qr AS INTEGER) AS qualifying_rank,
       CAST(fr AS INTEGER) AS finish_rank, CAST(qr - fr AS INTEGER) AS places_gained
FROM g
"""
"""Gaps and ranks per weekend and driver, ranks counted directly."""


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teammates over a season: the sessions both set a time in, who was faster how often, and the mean gap.

    Pairs are made inside a team's session, from one row per driver.  Of each
    pair the driver with the smaller number is ``driver_a``; the mean gap is
    negative if that driver is faster.
    """
    laps = tables.read_table(spark, data_dir, "weekend_laps").where(valid_lap() & F.col("Team").isNotNull())
    best = laps.groupBy("Year", "Team", "SessionKey", "DriverNumber").agg(F.min("LapTime").alias("best"))
    teams = best.groupBy("Year", "Team", "SessionKey").agg(F.sort_array(F.collect_list(F.struct("DriverNumber", "best"))).alias("drivers"))
    firsts = teams.select("Year", "Team", F.posexplode("drivers").alias("at", "a"), "drivers")
    pairs = firsts.select("Year", "Team", "a", F.explode(F.expr("slice(drivers, at + 2, size(drivers))")).alias("b"))
    gap = F.col("a.best") - F.col("b.best")
    return pairs.groupBy("Year", "Team", F.col("a.DriverNumber").alias("driver_a"), F.col("b.DriverNumber").alias("driver_b")).agg(
        F.count("*").alias("sessions"), F.count_if(gap < 0).alias("a_faster"), F.count_if(gap > 0).alias("b_faster"), F.avg(gap).alias("mean_gap_ms")
    )


TEAMMATE_HEAD_TO_HEAD_SQL = """
WITH b AS (
  SELECT Year, Team, SessionKey, DriverNumber, min(LapTime) AS best FROM weekend_laps WHERE LapTime > 0 AND IsAccurate GROUP BY ALL)
SELECT a.Year, a.Team, a.DriverNumber AS driver_a, b.DriverNumber AS driver_b, count(*) AS sessions,
       count(*) FILTER (a.best < b.best) AS a_faster, count(*) FILTER (b.best < a.best) AS b_faster, avg(a.best - b.best) AS mean_gap_ms
FROM b a JOIN b ON a.SessionKey = b.SessionKey AND a.Year = b.Year AND a.Team = b.Team AND a.DriverNumber < b.DriverNumber GROUP BY ALL
"""
"""Sessions and gaps of every pair of teammates, by joining drivers of one team."""
