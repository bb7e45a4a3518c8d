"""Race craft from lap timing: pit stops, places, strategy and pace of the race weekends.

A field is a few dozen cars and a race some dozens of laps, so the cars on one
lap of one race, and the laps of one car in it, are small groups.  Questions
about neighbours on track are answered inside such a group, with one sorted
or collected field per lap, and never by joining drivers with drivers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.scalars import trimmed_upper
from pitwall.operators.dedup import distinct_rows
from pitwall.plans.laps import RACE_SESSIONS, clean_lap
from pitwall.session import checkpoint_dir
from pitwall.sources import tables

CAR = ("SessionKey", "DriverNumber")


def _on_lap():
    """All cars of a session on one lap number."""
    return Window.partitionBy("SessionKey", "LapNumber")


def race_laps(spark: SparkSession, data_dir: str, sessions=("R",)) -> DataFrame:
    """Laps of the given kinds of session, exact repeats removed."""
    return distinct_rows(tables.read_table(spark, data_dir, "weekend_laps").where(F.col("Session").isin(*sessions)))


def _next_lap(column: str) -> Column:
    """Value of the driver's next lap number, null without one."""
    laps = Window.partitionBy(*CAR).orderBy("LapNumber")
    return F.when(F.lead("LapNumber").over(laps) == F.col("LapNumber") + 1, F.lead(column).over(laps))


def pit_costs(laps: DataFrame) -> DataFrame:
    """Median time lost by a pit stop per race: in-lap and out-lap against twice the driver's mean clean lap.

    Lap 1 is no clean lap.  Stops where any part is missing are skipped, and so are races without others.
    """
    pace = F.avg(F.when(clean_lap() & (F.col("LapNumber") > 1), F.col("LapTime"))).over(Window.partitionBy(*CAR))
    lost = F.col("LapTime") + _next_lap("LapTime") - 2 * pace
    stops = laps.withColumn("lost", lost).where(F.col("PitInTime").isNotNull() & F.col("lost").isNotNull())
    return stops.groupBy("SessionKey").agg(F.median("lost").alias("pit_cost_ms"))


_PIT_COST_CTE = """
laps_r AS (SELECT DISTINCT * FROM weekend_laps WHERE Session = 'R'),
pace AS (
  SELECT SessionKey, DriverNumber, avg(LapTime) AS mean_ms FROM laps_r
  WHERE LapTime IS NOT NULL AND PitInTime IS NULL AND PitOutTime IS NULL AND IsAccurate AND LapNumber > 1 GROUP BY ALL),
cost AS (
  SELECT a.SessionKey, median(a.LapTime + b.LapTime - 2 * p.mean_ms) AS pit_cost_ms
  FROM laps_r a JOIN laps_r b ON a.SessionKey = b.SessionKey AND a.DriverNumber = b.DriverNumber AND b.LapNumber = a.LapNumber + 1
  JOIN pace p ON p.SessionKey = a.SessionKey AND p.DriverNumber = a.DriverNumber
  WHERE a.PitInTime IS NOT NULL AND a.LapTime IS NOT NULL AND b.LapTime IS NOT NULL GROUP BY ALL)"""


def pit_rejoin_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every race lap: the place in which a car would rejoin if it stopped now, and the gaps around it.

    The race's pit cost is added to this car's time only; the others' times on
    the lap are read from one list per lap.
    """
    laps = race_laps(spark, data_dir)
    later = F.col("Time") + F.col("pit_cost_ms")
    others = F.transform(F.filter("field", lambda o: o["DriverNumber"] != F.col("DriverNumber")), lambda o: o["Time"])
    ahead = lambda time: F.filter("others", lambda t: t < time)
    field = laps.join(F.broadcast(pit_costs(laps)), "SessionKey").withColumn("field", F.collect_list(F.struct("DriverNumber", "Time")).over(_on_lap()))
    return field.withColumn("others", others).select(
        *CAR,
        "LapNumber",
        "pit_cost_ms",
        (F.size(ahead(F.col("Time"))) + 1).alias("position"),
        (F.size(ahead(later)) + 1).alias("rejoin_position"),
        (later - F.array_max(ahead(later))).alias("gap_ahead_ms"),
        (F.array_min(F.filter("others", lambda t: t >= later)) - later).alias("gap_behind_ms"),
    )


PIT_REJOIN_FORECAST_SQL = f"""
WITH {_PIT_COST_CTE}
SELECT l.SessionKey, l.DriverNumber, l.LapNumber, c.pit_cost_ms,
       CAST(1 + count(o.Time) FILTER (o.Time < l.Time) AS INTEGER) AS position,
       CAST(1 + count(o.Time) FILTER (o.Time < l.Time + c.pit_cost_ms) AS INTEGER) AS rejoin_position,
       l.Time + c.pit_cost_ms - max(o.Time) FILTER (o.Time < l.Time + c.pit_cost_ms) AS gap_ahead_ms,
       min(o.Time) FILTER (o.Time >= l.Time + c.pit_cost_ms) - (l.Time + c.pit_cost_ms) AS gap_behind_ms
FROM laps_r l JOIN cost c ON c.SessionKey = l.SessionKey
LEFT JOIN laps_r o ON o.SessionKey = l.SessionKey AND o.LapNumber = l.LapNumber AND o.DriverNumber <> l.DriverNumber
GROUP BY l.SessionKey, l.DriverNumber, l.LapNumber, l.Time, c.pit_cost_ms
"""
"""Place and gaps after a stop on every race lap, by joining each car with all others on the lap."""


def undercut_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stop made before the car ahead stopped: the time gained on that car, and whether it got past.

    The rival is the car next ahead on the lap before the stop.  The gap is
    taken again on the lap after the rival's own stop.  Each car's stops and
    lap times form one small row, which is looked up for both cars.
    """
    laps = race_laps(spark, data_dir, RACE_SESSIONS)
    cars = laps.groupBy(*CAR).agg(
        F.collect_set(F.when(F.col("PitInTime").isNotNull(), F.col("LapNumber"))).alias("stops"),
        F.map_from_entries(F.collect_set(F.struct("LapNumber", "Time"))).alias("times"),
    )
    next_ahead = F.max(F.struct("Time", -F.col("DriverNumber"))).over(_on_lap().orderBy("Time").rangeBetween(Window.unboundedPreceding, -1))
    before = laps.withColumn("ahead", next_ahead).where(F.col("ahead").isNotNull())
    chased = before.select(*CAR, (F.col("LapNumber") + 1).alias("stop_lap"), (-F.col("ahead.col2")).alias("rival"), (F.col("Time") - F.col("ahead.Time")).alias("gap_before_ms"))
    rivals = cars.select("SessionKey", F.col("DriverNumber").alias("rival"), F.col("stops").alias("rival_stops"), F.col("times").alias("rival_times"))
    joined = chased.join(cars, list(CAR)).where(F.array_contains("stops", F.col("stop_lap"))).join(rivals, ["SessionKey", "rival"])
    rival_lap = F.array_min(F.filter("rival_stops", lambda lap: lap >= F.col("stop_lap") - 1))
    again = F.exists("stops", lambda lap: (lap > F.col("stop_lap")) & (lap <= F.col("rival_lap") + 1))
    time = lambda times: F.try_element_at(F.col(times), F.col("rival_lap") + 1)
    return (
        joined.withColumn("rival_lap", rival_lap)
        .where((F.col("rival_lap") > F.col("stop_lap")) & ~again)
        .withColumn("gap_after_ms", time("times") - time("rival_times"))
        .where(F.col("gap_after_ms").isNotNull())
        .select(
            *CAR, "stop_lap", "rival", "rival_lap", "gap_before_ms", "gap_after_ms",
            (F.col("gap_before_ms") - F.col("gap_after_ms")).alias("gained_ms"), (F.col("gap_after_ms") < 0).alias("passed"),
        )
    )


UNDERCUT_OUTCOMES_SQL = """
WITH l AS (SELECT DISTINCT * FROM weekend_laps WHERE Session IN ('R', 'S')),
s AS (
  SELECT a.SessionKey, a.DriverNumber, a.LapNumber AS stop_lap, b.Time AS own, r.DriverNumber AS rival, r.Time AS theirs
  FROM l a JOIN l b ON b.SessionKey = a.SessionKey AND b.DriverNumber = a.DriverNumber AND b.LapNumber = a.LapNumber - 1
  JOIN l r ON r.SessionKey = a.SessionKey AND r.LapNumber = b.LapNumber AND r.Time < b.Time
  WHERE a.PitInTime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.SessionKey, a.DriverNumber, a.LapNumber ORDER BY r.Time DESC, r.DriverNumber) = 1),
m AS (
  SELECT s.*, (SELECT min(x.LapNumber) FROM l x WHERE x.SessionKey = s.SessionKey AND x.DriverNumber = s.rival
               AND x.PitInTime IS NOT NULL AND x.LapNumber >= s.stop_lap - 1) AS rival_lap FROM s)
SELECT m.SessionKey, m.DriverNumber, m.stop_lap, m.rival, m.rival_lap, own - theirs AS gap_before_ms, a.Time - b.Time AS gap_after_ms,
       own - theirs - (a.Time - b.Time) AS gained_ms, a.Time < b.Time AS passed
FROM m JOIN l a ON a.SessionKey = m.SessionKey AND a.DriverNumber = m.DriverNumber AND a.LapNumber = m.rival_lap + 1
JOIN l b ON b.SessionKey = m.SessionKey AND b.DriverNumber = m.rival AND b.LapNumber = m.rival_lap + 1
WHERE m.rival_lap > m.stop_lap AND NOT EXISTS (
  SELECT 1 FROM l x WHERE x.SessionKey = m.SessionKey AND x.DriverNumber = m.DriverNumber AND x.PitInTime IS NOT NULL
  AND x.LapNumber BETWEEN m.stop_lap + 1 AND m.rival_lap + 1)
"""
"""Stops before the car ahead stopped, with the gap to it before both stops and after."""


def overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pass of each race and sprint: who got past whom on which lap, on track or through a pit stop.

    Cars that end a lap at one time rank by driver number.  Each car is compared
    with the field of its lap, and only passes become rows.
    """
    laps = race_laps(spark, data_dir, RACE_SESSIONS)
    by_lap = Window.partitionBy(*CAR).orderBy("LapNumber")
    before = F.when(F.lag("LapNumber").over(by_lap) == F.col("LapNumber") - 1, F.lag("Time").over(by_lap))
    stopped = F.col("PitInTime").isNotNull() | F.col("PitOutTime").isNotNull()
    cars = laps.select(*CAR, "LapNumber", "Time", before.alias("before"), stopped.alias("stopped")).where(F.col("before").isNotNull())
    cars = cars.select("SessionKey", "LapNumber", F.struct("before", "DriverNumber", "Time", "stopped").alias("car"))
    ahead = lambda a, b, time: (a[time] < b[time]) | ((a[time] == b[time]) & (a["DriverNumber"] < b["DriverNumber"]))
    passed = F.filter("field", lambda o: ahead(o, F.col("car"), "before") & ahead(F.col("car"), o, "Time"))
    rows = cars.withColumn("field", F.collect_list("car").over(_on_lap())).select("SessionKey", "LapNumber", "car", F.explode(passed).alias("other"))
    return rows.select(
        "SessionKey",
        "LapNumber",
        "car.DriverNumber",
        F.col("other.DriverNumber").alias("passed"),
        F.when(F.col("other.stopped"), "pit").otherwise("track").alias("how"),
        (F.col("other.Time") - F.col("car.Time")).alias("gap_ms"),
    )


OVERTAKES_SQL = """
WITH l AS (SELECT DISTINCT * FROM weekend_laps WHERE Session IN ('R', 'S')),
c AS (
  SELECT a.SessionKey, a.LapNumber, a.DriverNumber, a.Time, b.Time AS before, a.PitInTime IS NOT NULL OR a.PitOutTime IS NOT NULL AS stopped
  FROM l a JOIN l b ON a.SessionKey = b.SessionKey AND a.DriverNumber = b.DriverNumber AND b.LapNumber = a.LapNumber - 1)
SELECT x.SessionKey, x.LapNumber, x.DriverNumber, y.DriverNumber AS passed, CASE WHEN y.stopped THEN 'pit' ELSE 'track' END AS how,
       y.Time - x.Time AS gap_ms
FROM c x JOIN c y ON x.SessionKey = y.SessionKey AND x.LapNumber = y.LapNumber
WHERE (y.before, y.DriverNumber) < (x.before, x.DriverNumber) AND (x.Time, x.DriverNumber) < (y.Time, y.DriverNumber)
"""
"""Pairs of cars that changed order between two laps, from all pairs on each lap."""


# ---------------------------------------------------------------- strategy


MOST_STOPS = 3


def _tyre_pace(laps: DataFrame) -> DataFrame:
    """Least-squares line of clean lap time on tyre age per race and compound, for compounds with enough laps."""
    compound = trimmed_upper("Compound")
    fitted = laps.where(clean_lap() & (F.col("LapNumber") > 1) & F.col("TyreLife").isNotNull() & compound.isNotNull() & (compound != "UNKNOWN"))
    lines = fitted.groupBy("SessionKey", compound.alias("compound")).agg(
        F.count("*").alias("laps"),
        F.min("TyreLife").alias("youngest"),
        F.max("TyreLife").alias("oldest"),
        F.regr_intercept("LapTime", "TyreLife").alias("fresh_ms"),
        F.regr_slope("LapTime", "TyreLife").alias("wear_ms"),
    )
    return lines.where("laps >= 3 AND youngest < oldest").select("SessionKey", "compound", "fresh_ms", "wear_ms")


def pit_strategy_search(spark: SparkSession, data_dir: str, *, most_stops: int = MOST_STOPS) -> DataFrame:
    """The fastest plan of tyre stints for each race and number of stops, from the race's own tyre wear and pit cost.

    Dynamic programming over laps: of all plans that cover equally many laps
    with equally many stints, end on the same compound and have used one or
    several compounds, only the fastest is extended.  Stints are added in order
    of their compounds, as their order doesn't matter.  A race needs at least
    two compounds.
    """
    checkpoint_dir(spark)
    laps = race_laps(spark, data_dir)
    length = laps.groupBy("SessionKey").agg(F.max("LapNumber").alias("race_laps"))
    races = F.broadcast(length.join(pit_costs(laps), "SessionKey"))
    n = F.col("stint_laps")
    stints = (
        _tyre_pace(laps)
        .join(races, "SessionKey")
        .withColumn("stint_laps", F.explode(F.sequence(F.lit(1), F.col("race_laps"))))
        .select(
            "SessionKey", "race_laps", "pit_cost_ms", "compound", "stint_laps",
            (n * F.col("fresh_ms") + n * (n + 1) / 2 * F.col("wear_ms")).alias("stint_ms"),
            F.concat_ws(":", "compound", n).alias("stint"),
        )
        .checkpoint()
    )
    plans = stints.select(
        "SessionKey", F.col("compound").alias("last"), F.lit(False).alias("mixed"), n.alias("covered"),
        F.struct(F.col("stint_ms").alias("ms"), F.array("stint").alias("stints")).alias("best"),
    )
    results = None
    for stops in range(1, most_stops + 1):
        last = stops == most_stops
        reach = F.col("covered") + n
        step = plans.join(stints, "SessionKey").where((F.col("compound") >= F.col("last")) & (reach == F.col("race_laps") if last else reach <= F.col("race_laps")))
        ms = F.col("best.ms") + F.col("stint_ms") + F.col("pit_cost_ms")
        plans = (
            step.groupBy("SessionKey", "race_laps", F.col("compound").alias("last"), (F.col("mixed") | (F.col("compound") != F.col("last"))).alias("mixed"), reach.alias("covered"))
            .agg(F.min(F.struct(ms.alias("ms"), F.array_sort(F.concat("best.stints", F.array("stint"))).alias("stints"))).alias("best"))
            .checkpoint()
        )
        whole = plans.where("mixed AND covered = race_laps").groupBy("SessionKey").agg(F.min("best").alias("best"))
        found = whole.select("SessionKey", F.lit(stops).alias("stops"), F.array_join("best.stints", ",").alias("plan"), F.col("best.ms").alias("total_ms"))
        results = found if results is None else results.union(found)
        plans = plans.drop("race_laps")
    return results


PIT_STRATEGY_SEARCH_SQL = f"""
WITH {_PIT_COST_CTE},
line AS (
  SELECT SessionKey, upper(trim(Compound)) AS compound, regr_intercept(LapTime, TyreLife) AS a, regr_slope(LapTime, TyreLife) AS b
  FROM laps_r WHERE LapTime IS NOT NULL AND PitInTime IS NULL AND PitOutTime IS NULL AND IsAccurate AND LapNumber > 1
    AND TyreLife IS NOT NULL AND upper(trim(Compound)) <> 'UNKNOWN'
  GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT TyreLife) >= 2),
race AS (SELECT SessionKey, max(LapNumber) AS laps, any_value(pit_cost_ms) AS cost FROM laps_r JOIN cost USING (SessionKey) GROUP BY ALL),
stint AS (
  SELECT SessionKey, laps, cost, compound, n, n * a + n * (n + 1) / 2 * b AS ms, compound || ':' || n AS label
  FROM line JOIN race USING (SessionKey), range(1, 200) r(n) WHERE n <= laps),
plan AS (
  SELECT a.SessionKey, 1 AS stops, [a.label, b.label] AS stints, a.ms + b.ms + a.cost AS ms
  FROM stint a JOIN stint b ON a.SessionKey = b.SessionKey AND a.n + b.n = a.laps AND a.compound <> b.compound
  UNION ALL
  SELECT a.SessionKey, 2, [a.label, b.label, c.label], a.ms + b.ms + c.ms + 2 * a.cost
  FROM stint a JOIN stint b ON a.SessionKey = b.SessionKey AND a.compound <= b.compound
  JOIN stint c ON a.SessionKey = c.SessionKey AND a.n + b.n + c.n = a.laps AND b.compound <= c.compound AND a.compound < c.compound
  UNION ALL
  SELECT a.SessionKey, 3, [a.label, b.label, c.label, d.label], a.ms + b.ms + c.ms + d.ms + 3 * a.cost
  FROM stint a JOIN stint b ON a.SessionKey = b.SessionKey AND a.compound <= b.compound
  JOIN stint c ON a.SessionKey = c.SessionKey AND b.compound <= c.compound
  JOIN stint d ON a.SessionKey = d.SessionKey AND a.n + b.n + c.n + d.n = a.laps AND c.compound <= d.compound AND a.compound < d.compound)
SELECT SessionKey, CAST(stops AS INTEGER) AS stops, array_to_string(list_sort(stints), ',') AS plan, ms AS total_ms FROM plan
QUALIFY row_number() OVER (PARTITION BY SessionKey, stops ORDER BY round(ms, 3), array_to_string(list_sort(stints), ',')) = 1
"""
"""The fastest plan of one, two and three stops per race, from all possible plans."""


# ---------------------------------------------------------------- pace


def _design(frame: pd.DataFrame) -> tuple[np.ndarray, list[tuple[str, str]]]:
    """Columns of the pace model for one race's laps, and what each stands for.

    The last compound's effect is minus the sum of the others'.
    """
    drivers, compounds = sorted(frame["DriverNumber"].unique()), sorted(frame["compound"].unique())
    driver = (frame["DriverNumber"].to_numpy()[:, None] == np.array(drivers)).astype(float)
    compound = (frame["compound"].to_numpy()[:, None] == np.array(compounds, object)).astype(float)
    wear = compound * frame["TyreLife"].to_numpy(float)[:, None]
    columns = np.column_stack([driver, compound[:, :-1] - compound[:, -1:], wear, frame["LapNumber"].to_numpy(float)])
    names = [("driver", str(d)) for d in drivers] + [("compound", c) for c in compounds[:-1]] + [("wear", c) for c in compounds] + [("trend", "race")]
    return columns, names


def _fit(frame: pd.DataFrame):
    """Least-squares values of the pace model for one race, or none if the laps don't settle them all."""
    columns, names = _design(frame)
    scale = np.sqrt((columns**2).sum(0))
    scale[scale == 0] = 1
    values, _, rank, _ = np.linalg.lstsq(columns / scale, frame["LapTime"].to_numpy(float), rcond=1e-10)
    return (columns, names, values / scale) if rank == len(names) else None


def modelled_laps(laps: DataFrame) -> DataFrame:
    """Race laps that the pace model is fitted to: clean, after lap 1, with known tyre and tyre age."""
    compound = trimmed_upper("Compound")
    known = clean_lap() & (F.col("LapNumber") > 1) & F.col("TyreLife").isNotNull() & compound.isNotNull() & (compound != "UNKNOWN")
    return laps.where(known).withColumn("compound_name", compound)


_MODEL_INPUT = ("SessionKey", "DriverNumber", "LapNumber", "LapTime", "TyreLife", "LapStartTime")


def race_pace_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate lap times of each race into driver, compound, tyre wear and the trend over the race.

    One small least-squares fit per race, side by side.  Compound effects sum
    to 0.  Races whose laps don't settle every value are left out.
    """

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if found := _fit(frame):
            _, names, values = found
            by_driver, by_compound = frame["DriverNumber"].astype(str).value_counts(), frame["compound"].value_counts()
            count = {"driver": by_driver.get, "compound": by_compound.get, "wear": by_compound.get, "trend": lambda _: len(frame)}
            last = frame["compound"].max()
            names = names + [("compound", last)]
            values = np.append(values, -sum(v for (term, _), v in zip(names, values) if term == "compound"))
            rows = [(frame["SessionKey"].iloc[0], term, name, value, count[term](name)) for (term, name), value in zip(names, values)]
        return pd.DataFrame(rows, columns=["SessionKey", "term", "name", "value_ms", "laps"])

    laps = modelled_laps(race_laps(spark, data_dir)).select(*_MODEL_INPUT, F.col("compound_name").alias("compound"))
    return laps.groupBy("SessionKey").applyInPandas(fit, "SessionKey long, term string, name string, value_ms double, laps long")


def traffic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap time lost in traffic per race, by the gap in whole seconds to the car ahead at the lap's start.

    The loss is the lap time minus what the race's pace model expects.  The car
    ahead is whichever other car last ended a lap, lapped cars included; it is
    found in one window over the race's line crossings in time order.
    """

    def losses(frame: pd.DataFrame) -> pd.DataFrame:
        found = _fit(frame)
        if found is None:
            return pd.DataFrame({"SessionKey": [], "DriverNumber": [], "LapStartTime": [], "loss": []})
        columns, _, values = found
        return frame[["SessionKey", "DriverNumber", "LapStartTime"]].assign(loss=frame["LapTime"] - columns @ values)

    laps = race_laps(spark, data_dir)
    fitted = modelled_laps(laps).select(*_MODEL_INPUT, F.col("compound_name").alias("compound"))
    starts = fitted.groupBy("SessionKey").applyInPandas(losses, "SessionKey long, DriverNumber int, LapStartTime long, loss double")
    crossings = Window.partitionBy("SessionKey").orderBy("Time", "DriverNumber")
    before = F.lag(F.struct("Time", "DriverNumber")).over(crossings)
    ends = (
        laps.select(*CAR, "Time")
        .withColumn("before", before)
        .withColumn("other", F.last(F.when(F.col("before.DriverNumber") != F.col("DriverNumber"), F.col("before.Time")), True).over(crossings))
        .select("SessionKey", F.col("Time").alias("at"), F.struct("Time", "DriverNumber", "other").alias("crossing"))
    )
    so_far = Window.partitionBy("SessionKey").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    latest = starts.withColumnRenamed("LapStartTime", "at").unionByName(ends, allowMissingColumns=True).withColumn("latest", F.max("crossing").over(so_far))
    ahead = F.when(F.col("latest.DriverNumber") != F.col("DriverNumber"), F.col("latest.Time")).otherwise(F.col("latest.other"))
    gap = F.floor((F.col("at") - ahead) / 1000).cast("int")
    return latest.where("loss IS NOT NULL").groupBy("SessionKey", gap.alias("gap_s")).agg(F.count("*").alias("laps"), F.round(F.avg("loss"), 3).alias("mean_loss_ms"))
