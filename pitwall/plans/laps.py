"""Lap timing jobs and reports: stints, pace, best laps, pit stops, tyre and timing checks.

All of them read the ``laps`` table only.  Per-driver work is partitioned by
session and driver; per-session rankings run over one row per driver after
aggregation has shrunk the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.scalars import category_label, clean_compound, millis_to_duration, millis_to_timestamp, trimmed_upper
from pitwall.operators import selection, stints
from pitwall.operators.ordering import global_position
from pitwall.plans import inputs
from pitwall.plans.store import save
from pitwall.schemas import LAP_KEY, LAP_MILLIS_COLUMNS
from pitwall.sources import tables

STINT_COLUMNS = (
    "SessionKey",
    "DriverNumber",
    "LapNumber",
    "Time",
    "LapStartTime",
    "PitOutTime",
    "LapTime",
    "IsAccurate",
    "Stint_Actual",
    "StintLapNumber",
)

DEFAULT_DRIVER = 10
DEFAULT_STINT = 2


def valid_lap() -> Column:
    """A timed lap fit for pace comparisons: a positive lap time flagged accurate."""
    return F.col("LapTime").isNotNull() & (F.col("LapTime") > 0) & F.coalesce(F.col("IsAccurate"), F.lit(False))


def clean_lap() -> Column:
    """A representative lap of a stint: timed, accurate, and neither leaving nor entering the pits."""
    return (
        F.col("LapTime").isNotNull()
        & F.col("PitOutTime").isNull()
        & F.col("PitInTime").isNull()
        & F.coalesce(F.col("IsAccurate"), F.lit(False))
    )


# ---------------------------------------------------------------- stints


def stint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number every driver's stints and stint laps in every session, and store the table.

    The stored table keeps all lap columns, partitioned by session; a re-run
    replaces it, so it holds just the sessions that ``laps`` holds.
    """
    numbered = inputs.stint_laps(spark, data_dir)
    stored = save(numbered, spark, data_dir, "stint_table", partition_by=("SessionKey",))
    return stored.select(*STINT_COLUMNS)


STINTS_CTE = """
stint_laps AS (SELECT DISTINCT * FROM laps),
stint_runs AS (
  SELECT *, CAST(1 + count(PitOutTime) OVER (
      PARTITION BY SessionKey, DriverNumber
      ORDER BY Time ASC NULLS LAST, LapNumber ASC NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS Stint_Actual
  FROM stint_laps
),
st AS (
  SELECT *, CAST(row_number() OVER (
      PARTITION BY SessionKey, DriverNumber, Stint_Actual
      ORDER BY LapStartTime ASC NULLS LAST, Time ASC NULLS LAST, LapNumber ASC NULLS LAST) AS INTEGER) AS StintLapNumber
  FROM stint_runs
)"""
"""SQL common table expressions ending in ``st``: repeat-free laps with stint numbers."""

STINT_TABLE_SQL = f"""
WITH {STINTS_CTE}
SELECT SessionKey, DriverNumber, LapNumber, Time, LapStartTime, PitOutTime, LapTime, IsAccurate,
       Stint_Actual, StintLapNumber
FROM st
"""
"""Stint and stint-lap numbers of every repeat-free lap."""


def stint_pace(spark: SparkSession, data_dir: str, *, driver=DEFAULT_DRIVER, stint: int = DEFAULT_STINT) -> DataFrame:
    """Lap times through one stint of one driver, in every session, in stint-lap order."""
    laps = selection.select_driver(inputs.clean_laps(spark, data_dir), driver)
    numbered = stints.number_stints(laps)
    return (
        numbered.where(F.col("Stint_Actual") == F.lit(int(stint)))
        .select("SessionKey", "StintLapNumber", "LapNumber", "LapTime", "IsAccurate")
        .orderBy("SessionKey", "StintLapNumber")
    )


STINT_PACE_SQL = f"""
SELECT SessionKey, StintLapNumber, LapNumber, LapTime, IsAccurate
FROM ({STINT_TABLE_SQL}) s WHERE DriverNumber = 10 AND Stint_Actual = 2
"""


def driver_pace_timeline(spark: SparkSession, data_dir: str, *, driver=DEFAULT_DRIVER) -> DataFrame:
    """One driver's lap times through each session, one series per stint, stints in numeric order."""
    laps = selection.select_driver(inputs.clean_laps(spark, data_dir), driver)
    return (
        stints.number_stints(laps)
        .select(
            "SessionKey",
            category_label("Stint_Actual").alias("StintLabel"),
            "Stint_Actual",
            "LapNumber",
            "LapStartTime",
            "LapTime",
        )
        .orderBy("SessionKey", "Stint_Actual", F.asc_nulls_last("LapStartTime"), "LapNumber")
    )


DRIVER_PACE_TIMELINE_SQL = f"""
SELECT SessionKey, CAST(Stint_Actual AS VARCHAR) AS StintLabel, Stint_Actual, LapNumber, LapStartTime, LapTime
FROM ({STINT_TABLE_SQL}) s WHERE DriverNumber = 10
"""


def non_pit_laps(spark: SparkSession, data_dir: str, *, driver=DEFAULT_DRIVER) -> DataFrame:
    """Laps that neither leave nor enter the pits, keeping the stint numbers they had among all laps."""
    laps = selection.select_driver(inputs.clean_laps(spark, data_dir), driver)
    return (
        stints.number_stints(laps)
        .where(F.col("PitOutTime").isNull() & F.col("PitInTime").isNull())
        .select("SessionKey", "DriverNumber", "LapNumber", "LapTime", "Stint_Actual", "StintLapNumber")
    )


NON_PIT_LAPS_SQL = f"""
WITH {STINTS_CTE}
SELECT SessionKey, DriverNumber, LapNumber, LapTime, Stint_Actual, StintLapNumber
FROM st WHERE DriverNumber = 10 AND PitOutTime IS NULL AND PitInTime IS NULL
"""


def driver_laps(spark: SparkSession, data_dir: str, *, driver=DEFAULT_DRIVER) -> DataFrame:
    """All repeat-free laps of one driver across every session; an absent driver gives no rows."""
    laps = selection.select_driver(inputs.clean_laps(spark, data_dir), driver)
    return laps.select(
        "SessionKey", "DriverNumber", "LapNumber", "Time", "LapTime", "LapStartTime",
        "PitOutTime", "PitInTime", "Compound", "TyreLife", "Team", "IsAccurate",
    )


DRIVER_LAPS_SQL = """
SELECT SessionKey, DriverNumber, LapNumber, Time, LapTime, LapStartTime, PitOutTime, PitInTime,
       Compound, TyreLife, Team, IsAccurate
FROM (SELECT DISTINCT * FROM laps) WHERE DriverNumber = 10
"""


def driver_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers of each session in order of first appearance on track (the driver selector)."""
    return stints.first_appearance(tables.laps(spark, data_dir))


DRIVER_LIST_SQL = """
WITH d AS (
  SELECT SessionKey, DriverNumber, min(LapStartTime) AS first_lap_start
  FROM laps WHERE DriverNumber IS NOT NULL GROUP BY SessionKey, DriverNumber
)
SELECT SessionKey, DriverNumber, first_lap_start,
       CAST(row_number() OVER (PARTITION BY SessionKey ORDER BY first_lap_start ASC NULLS LAST, DriverNumber) AS INTEGER) AS position
FROM d
"""


def ordered_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """All repeat-free laps numbered in presentation order: session, lap start, lap end, driver, lap."""
    laps = inputs.clean_laps(spark, data_dir).select(
        "SessionKey", "DriverNumber", "LapNumber", "LapStartTime", "Time"
    )
    order = [
        F.asc_nulls_last("SessionKey"),
        F.asc_nulls_last("LapStartTime"),
        F.asc_nulls_last("Time"),
        F.asc_nulls_last("DriverNumber"),
        F.asc_nulls_last("LapNumber"),
    ]
    numbered = global_position(laps, order)
    return numbered.select("position", "SessionKey", "DriverNumber", "LapNumber", "LapStartTime", "Time")


ORDERED_LAPS_SQL = """
SELECT row_number() OVER (ORDER BY SessionKey ASC NULLS LAST, LapStartTime ASC NULLS LAST, Time ASC NULLS LAST,
                                   DriverNumber ASC NULLS LAST, LapNumber ASC NULLS LAST) AS position,
       SessionKey, DriverNumber, LapNumber, LapStartTime, Time
FROM (SELECT DISTINCT * FROM laps)
"""


def normalize_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap timing retyped: millisecond columns as exact durations, ``LapStartDate`` as a UTC instant."""
    laps = tables.laps(spark, data_dir)
    return laps.select(
        "SessionKey",
        "DriverNumber",
        "LapNumber",
        *[millis_to_duration(c).alias(c) for c in LAP_MILLIS_COLUMNS],
        millis_to_timestamp("LapStartDate").alias("LapStartDate"),
    )


NORMALIZE_LAPS_SQL = (
    "SELECT SessionKey, DriverNumber, LapNumber, "
    + ", ".join(f"to_milliseconds({c}) AS {c}" for c in LAP_MILLIS_COLUMNS)
    + ", make_timestamptz(LapStartDate * 1000) AS LapStartDate FROM laps"
)


# ---------------------------------------------------------------- pace


def best_laps(laps: DataFrame) -> DataFrame:
    """Each driver's fastest valid lap per session (ties to the smaller lap number)."""
    pick = F.min(
        F.struct(
            F.col("LapTime"),
            F.col("LapNumber"),
            F.col("Sector1Time"),
            F.col("Sector2Time"),
            F.col("Sector3Time"),
            trimmed_upper("Compound").alias("Compound"),
            F.col("TyreLife"),
        )
    ).alias("best")
    return (
        laps.where(valid_lap())
        .groupBy("SessionKey", "DriverNumber")
        .agg(pick)
        .select(
            "SessionKey",
            "DriverNumber",
            "best.LapNumber",
            "best.LapTime",
            "best.Sector1Time",
            "best.Sector2Time",
            "best.Sector3Time",
            "best.Compound",
            "best.TyreLife",
        )
    )


def best_lap_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's fastest valid lap in each session, with its sector times and tyre."""
    return best_laps(tables.laps(spark, data_dir))


BEST_LAP_PER_DRIVER_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY SessionKey, DriverNumber
                               ORDER BY LapTime, LapNumber, Sector1Time NULLS FIRST, Sector2Time NULLS FIRST,
                                        Sector3Time NULLS FIRST, upper(trim(Compound)) NULLS FIRST, TyreLife NULLS FIRST) AS rn
  FROM laps WHERE LapTime IS NOT NULL AND LapTime > 0 AND IsAccurate
)
SELECT SessionKey, DriverNumber, LapNumber, LapTime, Sector1Time, Sector2Time, Sector3Time,
       upper(trim(Compound)) AS Compound, TyreLife
FROM v WHERE rn = 1
"""


def session_pace_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers ranked in each session by fastest valid lap, with the gap to the fastest and the team."""
    laps = tables.laps(spark, data_dir)
    best = best_laps(laps).select("SessionKey", "DriverNumber", F.col("LapTime").alias("best_lap_ms"))
    teams = laps.groupBy("SessionKey", "DriverNumber").agg(
        F.mode("Team", deterministic=True).alias("Team")
    )
    session = Window.partitionBy("SessionKey")
    ranked = best.select(
        "*",
        F.rank().over(session.orderBy("best_lap_ms")).cast("int").alias("rank"),
        (F.col("best_lap_ms") - F.min("best_lap_ms").over(session)).alias("gap_ms"),
    )
    return ranked.join(teams, ["SessionKey", "DriverNumber"], "left").select(
        "SessionKey", "DriverNumber", "Team", "best_lap_ms", "rank", "gap_ms"
    )


SESSION_PACE_RANKING_SQL = """
WITH b AS (
  SELECT SessionKey, DriverNumber, min(LapTime) AS best_lap_ms
  FROM laps WHERE LapTime IS NOT NULL AND LapTime > 0 AND IsAccurate
  GROUP BY SessionKey, DriverNumber
),
tc AS (
  SELECT SessionKey, DriverNumber, Team, count(*) AS n FROM laps WHERE Team IS NOT NULL
  GROUP BY SessionKey, DriverNumber, Team
),
t AS (
  SELECT SessionKey, DriverNumber, Team FROM (
    SELECT *, row_number() OVER (PARTITION BY SessionKey, DriverNumber ORDER BY n DESC, Team) AS rn FROM tc)
  WHERE rn = 1
)
SELECT b.SessionKey, b.DriverNumber, t.Team, b.best_lap_ms,
       CAST(rank() OVER (PARTITION BY b.SessionKey ORDER BY b.best_lap_ms) AS INTEGER) AS rank,
       b.best_lap_ms - min(b.best_lap_ms) OVER (PARTITION BY b.SessionKey) AS gap_ms
FROM b LEFT JOIN t ON b.SessionKey = t.SessionKey AND b.DriverNumber = t.DriverNumber
"""


def theoretical_best_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and session: the sum of the best sector times against the best actual lap."""
    laps = tables.laps(spark, data_dir).where(valid_lap())

    def best_sector(c: str) -> Column:
        return F.min(F.when(F.col(c) > 0, F.col(c)))

    agg = laps.groupBy("SessionKey", "DriverNumber").agg(
        best_sector("Sector1Time").alias("best_s1"),
        best_sector("Sector2Time").alias("best_s2"),
        best_sector("Sector3Time").alias("best_s3"),
        F.min("LapTime").alias("best_lap_ms"),
    )
    theo = F.col("best_s1") + F.col("best_s2") + F.col("best_s3")
    return agg.select(
        "SessionKey", "DriverNumber", "best_s1", "best_s2", "best_s3",
        theo.alias("theoretical_ms"), "best_lap_ms",
        (F.col("best_lap_ms") - theo).alias("delta_ms"),
    )


THEORETICAL_BEST_LAP_SQL = """
WITH a AS (
  SELECT SessionKey, DriverNumber,
         min(CASE WHEN Sector1Time > 0 THEN Sector1Time END) AS best_s1,
         min(CASE WHEN Sector2Time > 0 THEN Sector2Time END) AS best_s2,
         min(CASE WHEN Sector3Time > 0 THEN Sector3Time END) AS best_s3,
         min(LapTime) AS best_lap_ms
  FROM laps WHERE LapTime IS NOT NULL AND LapTime > 0 AND IsAccurate
  GROUP BY SessionKey, DriverNumber
)
SELECT SessionKey, DriverNumber, best_s1, best_s2, best_s3, best_s1 + best_s2 + best_s3 AS theoretical_ms,
       best_lap_ms, best_lap_ms - (best_s1 + best_s2 + best_s3) AS delta_ms
FROM a
"""


def pit_stop_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each driver spent between a pit entry and the next pit exit, per stop."""
    return stints.pit_stops(inputs.clean_laps(spark, data_dir))


PIT_STOP_DURATIONS_SQL = """
WITH l AS (SELECT DISTINCT * FROM laps),
o AS (
  SELECT *, row_number() OVER (PARTITION BY SessionKey, DriverNumber
                               ORDER BY Time ASC NULLS LAST, LapNumber ASC NULLS LAST) AS ord
  FROM l
),
x AS (
  SELECT i.SessionKey, i.DriverNumber, i.LapNumber AS in_lap, i.PitInTime, o2.LapNumber AS out_lap,
         o2.PitOutTime, row_number() OVER (PARTITION BY i.SessionKey, i.DriverNumber, i.ord ORDER BY o2.ord) AS k
  FROM o i JOIN o o2 ON i.SessionKey = o2.SessionKey AND i.DriverNumber = o2.DriverNumber
   AND o2.ord > i.ord AND o2.PitOutTime IS NOT NULL
  WHERE i.PitInTime IS NOT NULL
)
SELECT SessionKey, DriverNumber, in_lap, out_lap, PitOutTime - PitInTime AS stop_ms FROM x WHERE k = 1
"""


# ---------------------------------------------------------------- stints and tyres


def stint_statistics(numbered: DataFrame) -> DataFrame:
    """One row per stint of stint-numbered laps: laps, tyre, and clean-lap times."""
    clean_time = F.when(clean_lap(), F.col("LapTime"))
    return numbered.groupBy("SessionKey", "DriverNumber", "Stint_Actual").agg(
        F.count(F.lit(1)).alias("laps"),
        F.mode(trimmed_upper("Compound"), deterministic=True).alias("Compound"),
        F.min(F.struct("StintLapNumber", "TyreLife")).getField("TyreLife").alias("first_tyre_life"),
        F.max(F.struct("StintLapNumber", "TyreLife")).getField("TyreLife").alias("last_tyre_life"),
        F.count(clean_time).alias("clean_laps"),
        F.avg(clean_time).alias("mean_lap_ms"),
        F.min(clean_time).alias("best_lap_ms"),
    )


def stint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per driver stint: laps, main tyre, tyre age at both ends and clean-lap pace."""
    return stint_statistics(inputs.stint_laps(spark, data_dir))


STINT_SUMMARY_SQL = f"""
WITH {STINTS_CTE},
s AS (SELECT * FROM st),
c AS (
  SELECT SessionKey, DriverNumber, Stint_Actual, Compound FROM (
    SELECT SessionKey, DriverNumber, Stint_Actual, upper(trim(Compound)) AS Compound,
           row_number() OVER (PARTITION BY SessionKey, DriverNumber, Stint_Actual ORDER BY count(*) DESC, upper(trim(Compound))) AS rn
    FROM s WHERE Compound IS NOT NULL GROUP BY SessionKey, DriverNumber, Stint_Actual, upper(trim(Compound)))
  WHERE rn = 1
),
a AS (
  SELECT SessionKey, DriverNumber, Stint_Actual, count(*) AS laps,
         arg_min(TyreLife, StintLapNumber) AS first_tyre_life,
         arg_max(TyreLife, StintLapNumber) AS last_tyre_life,
         count(*) FILTER (WHERE LapTime IS NOT NULL AND PitOutTime IS NULL AND PitInTime IS NULL AND IsAccurate) AS clean_laps,
         avg(LapTime) FILTER (WHERE LapTime IS NOT NULL AND PitOutTime IS NULL AND PitInTime IS NULL AND IsAccurate) AS mean_lap_ms,
         min(LapTime) FILTER (WHERE LapTime IS NOT NULL AND PitOutTime IS NULL AND PitInTime IS NULL AND IsAccurate) AS best_lap_ms
  FROM s GROUP BY SessionKey, DriverNumber, Stint_Actual
)
SELECT a.SessionKey, a.DriverNumber, a.Stint_Actual, a.laps, c.Compound, a.first_tyre_life, a.last_tyre_life,
       a.clean_laps, a.mean_lap_ms, a.best_lap_ms
FROM a LEFT JOIN c USING (SessionKey, DriverNumber, Stint_Actual)
"""


def tyre_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap-time loss per lap of tyre age in each stint: least-squares line of clean lap time on tyre age."""
    laps = inputs.stint_laps(spark, data_dir).where(clean_lap() & F.col("TyreLife").isNotNull())
    y, x = F.col("LapTime").cast("double"), F.col("TyreLife").cast("double")
    agg = laps.groupBy("SessionKey", "DriverNumber", "Stint_Actual").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.covar_pop(x, y).alias("_cov"),
    )
    fitted = (F.col("n") >= 3) & (F.col("_vx") > 0)
    slope = F.when(fitted, F.col("_slope"))
    return agg.select(
        "SessionKey",
        "DriverNumber",
        "Stint_Actual",
        "n",
        slope.alias("slope_ms_per_lap"),
        F.when(fitted, F.col("_intercept")).alias("intercept_ms"),
        F.when(fitted & (F.col("_vy") > 0), F.col("_cov") * F.col("_cov") / (F.col("_vx") * F.col("_vy"))).alias("r2"),
    )


TYRE_DEGRADATION_SQL = f"""
WITH {STINTS_CTE},
s AS (
  SELECT * FROM st
  WHERE LapTime IS NOT NULL AND PitOutTime IS NULL AND PitInTime IS NULL AND IsAccurate
    AND TyreLife IS NOT NULL
),
a AS (
  SELECT SessionKey, DriverNumber, Stint_Actual, count(*) AS n,
         var_pop(CAST(TyreLife AS DOUBLE)) AS vx, var_pop(CAST(LapTime AS DOUBLE)) AS vy,
         regr_slope(CAST(LapTime AS DOUBLE), CAST(TyreLife AS DOUBLE)) AS slope,
         regr_intercept(CAST(LapTime AS DOUBLE), CAST(TyreLife AS DOUBLE)) AS intercept,
         corr(CAST(TyreLife AS DOUBLE), CAST(LapTime AS DOUBLE)) AS r
  FROM s GROUP BY SessionKey, DriverNumber, Stint_Actual
)
SELECT SessionKey, DriverNumber, Stint_Actual, n,
       CASE WHEN n >= 3 AND vx > 0 THEN slope END AS slope_ms_per_lap,
       CASE WHEN n >= 3 AND vx > 0 THEN intercept END AS intercept_ms,
       CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN r * r END AS r2
FROM a
"""


def compound_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw compound text mapped to the five compound names; laps and raw spellings per session."""
    laps = inputs.clean_laps(spark, data_dir)
    raw = F.col("Compound")
    return (
        laps.groupBy("SessionKey", clean_compound(raw).alias("_clean"))
        .agg(
            F.count(F.lit(1)).alias("laps"),
            (F.count_distinct(raw) + F.max(raw.isNull().cast("long"))).alias("raw_variants"),
        )
        .select("SessionKey", F.col("_clean").alias("compound"), "laps", "raw_variants")
    )


_CLEAN_COMPOUND_SQL = (
    "CASE WHEN upper(trim(Compound)) IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') "
    "THEN upper(trim(Compound)) ELSE 'UNKNOWN' END"
)

COMPOUND_CLEANUP_SQL = f"""
SELECT SessionKey, clean AS compound, count(*) AS laps,
       count(DISTINCT raw) + max(CASE WHEN raw IS NULL THEN 1 ELSE 0 END) AS raw_variants
FROM (SELECT SessionKey, Compound AS raw, {_CLEAN_COMPOUND_SQL} AS clean FROM (SELECT DISTINCT * FROM laps))
GROUP BY SessionKey, clean
"""
"""Laps and distinct raw spellings per session and cleaned compound."""

QUANTILE_ACCURACY = 10_000
"""Sketch accuracy of the approximate quantiles: rank error at most n / 10,000."""


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str, *, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile valid lap times per session and cleaned compound.

    Quantiles come from mergeable sketches, built per partition and combined,
    so a session of any size costs one pass and bounded memory.
    """
    laps = inputs.clean_laps(spark, data_dir).where(valid_lap())
    agg = (
        laps.groupBy("SessionKey", clean_compound("Compound").alias("_clean"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("LapTime", [0.1, 0.5, 0.9], accuracy).alias("q"),
        )
    )
    return agg.select(
        "SessionKey", F.col("_clean").alias("compound"), "n",
        F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"),
    )


# ---------------------------------------------------------------- checks and seasons

LAP_CHECKS = ("null_key", "duplicate_key", "order", "length", "sectors")


def _any_descending(cols: list[str]) -> Column:
    tests = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            tests.append(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(b) <= F.col(a)))
    return F.coalesce(*[F.greatest(*tests)], F.lit(False)) if len(tests) > 1 else tests[0]


def check_laps(laps: DataFrame) -> DataFrame:
    """Lap rows with ``status`` ('valid' or 'quarantined') and the first failed check as ``reason``.

    Checks, in order: a null key part; another distinct row with the same
    key; cut points (lap start and the three sector ends) not strictly
    ascending where present; a lap time more than 1 ms off the timed span; a
    lap time more than 3 ms off the sum of the three sector times.
    """
    key = Window.partitionBy(*LAP_KEY)
    null_key = F.col("SessionKey").isNull() | F.col("DriverNumber").isNull() | F.col("LapNumber").isNull()
    dup = F.count(F.lit(1)).over(key) > 1
    order = _any_descending(["LapStartTime", "Sector1SessionTime", "Sector2SessionTime", "Sector3SessionTime"])
    span = F.col("Sector3SessionTime") - F.col("LapStartTime")
    length = F.coalesce(F.abs(F.col("LapTime") - span) > 1, F.lit(False))
    sector_sum = F.col("Sector1Time") + F.col("Sector2Time") + F.col("Sector3Time")
    sectors = F.coalesce(F.abs(sector_sum - F.col("LapTime")) > 3, F.lit(False))
    reason = (
        F.when(null_key, F.lit("null_key"))
        .when(dup, F.lit("duplicate_key"))
        .when(order, F.lit("order"))
        .when(length, F.lit("length"))
        .when(sectors, F.lit("sectors"))
    )
    return laps.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    )


def lap_timing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each repeat-free lap's timing; store valid laps and quarantined laps with their reason."""
    checked = check_laps(inputs.clean_laps(spark, data_dir))
    stored = save(checked, spark, data_dir, "lap_timing_validation", partition_by=("status",))
    return stored.select("SessionKey", "DriverNumber", "LapNumber", "LapStartTime", "LapTime", "status", "reason")


def _order_sql() -> str:
    cols = ["LapStartTime", "Sector1SessionTime", "Sector2SessionTime", "Sector3SessionTime"]
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            parts.append(f"coalesce({b} <= {a}, false)")
    return " OR ".join(parts)


LAP_TIMING_VALIDATION_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM laps),
c AS (
  SELECT *, count(*) OVER (PARTITION BY SessionKey, DriverNumber, LapNumber) AS kn FROM l
),
r AS (
  SELECT *, CASE
      WHEN SessionKey IS NULL OR DriverNumber IS NULL OR LapNumber IS NULL THEN 'null_key'
      WHEN kn > 1 THEN 'duplicate_key'
      WHEN {_order_sql()} THEN 'order'
      WHEN coalesce(abs(LapTime - (Sector3SessionTime - LapStartTime)) > 1, false) THEN 'length'
      WHEN coalesce(abs(Sector1Time + Sector2Time + Sector3Time - LapTime) > 3, false) THEN 'sectors'
    END AS reason
  FROM c
)
SELECT SessionKey, DriverNumber, LapNumber, LapStartTime, LapTime,
       CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason
FROM r
"""


def driver_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and year: sessions, laps, stints, pit-free laps and best accurate lap."""
    numbered = inputs.stint_laps(spark, data_dir)
    return numbered.groupBy("Year", "DriverNumber").agg(
        F.count_distinct("SessionKey").alias("sessions"),
        F.count(F.lit(1)).alias("laps"),
        F.count_distinct("SessionKey", "Stint_Actual").alias("stints"),
        F.count(F.when(F.col("PitOutTime").isNull() & F.col("PitInTime").isNull(), F.lit(1))).alias("pit_free_laps"),
        F.min(F.when(F.col("IsAccurate"), F.col("LapTime"))).alias("best_lap_ms"),
    )


DRIVER_SEASON_SUMMARY_SQL = f"""
WITH {STINTS_CTE}
SELECT Year, DriverNumber, count(DISTINCT SessionKey) AS sessions, count(*) AS laps,
       count(DISTINCT (SessionKey, Stint_Actual)) AS stints,
       count(*) FILTER (WHERE PitOutTime IS NULL AND PitInTime IS NULL) AS pit_free_laps,
       min(CASE WHEN IsAccurate THEN LapTime END) AS best_lap_ms
FROM st GROUP BY Year, DriverNumber
"""


RACE_SESSIONS = ("R", "S")
"""Session names of races and sprints, where the order at each lap is a running order."""


def lap_positions(spark: SparkSession, data_dir: str, *, sessions=RACE_SESSIONS) -> DataFrame:
    """Running order of each race at every lap: position, gap to the leader and to the car ahead.

    Laps are repeat-free and need a lap-end ``Time``; a lap key timed twice
    keeps its earliest end.  Drivers completing the same lap number are
    ordered by when they completed it (ties: driver number), so ``position``
    is the order crossing the line on that lap.  Each window holds one lap
    number of one session, a group no larger than the field.
    """
    laps = inputs.clean_laps(spark, data_dir).where(
        F.col("Session").isin(list(sessions)) & F.col("Time").isNotNull()
    )
    ends = laps.groupBy("SessionKey", "LapNumber", "DriverNumber").agg(F.min("Time").alias("Time"))
    crossing = Window.partitionBy("SessionKey", "LapNumber").orderBy("Time", "DriverNumber")
    lap_group = Window.partitionBy("SessionKey", "LapNumber")
    return ends.select(
        "SessionKey", "LapNumber", "DriverNumber", "Time",
        F.row_number().over(crossing).cast("int").alias("position"),
        (F.col("Time") - F.min("Time").over(lap_group)).alias("gap_to_leader_ms"),
        (F.col("Time") - F.lag("Time").over(crossing)).alias("gap_to_ahead_ms"),
    )


LAP_POSITIONS_SQL = """
WITH e AS (
  SELECT SessionKey, LapNumber, DriverNumber, min(Time) AS Time
  FROM (SELECT DISTINCT * FROM laps)
  WHERE Session IN ('R', 'S') AND Time IS NOT NULL
  GROUP BY SessionKey, LapNumber, DriverNumber
)
SELECT SessionKey, LapNumber, DriverNumber, Time,
       CAST(row_number() OVER (PARTITION BY SessionKey, LapNumber ORDER BY Time, DriverNumber) AS INTEGER) AS position,
       Time - min(Time) OVER (PARTITION BY SessionKey, LapNumber) AS gap_to_leader_ms,
       Time - lag(Time) OVER (PARTITION BY SessionKey, LapNumber ORDER BY Time, DriverNumber) AS gap_to_ahead_ms
FROM e
"""
"""Order of lap completion per race lap number, with gaps to the leader and to the car ahead."""


def sector_time_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid lap: time lost in each sector against the driver's best sector time of the session.

    Laps are repeat-free and valid (positive lap time flagged accurate).
    Best sector times are the driver's smallest positive sector times over
    those laps, as in :func:`theoretical_best_lap`; a lap's loss in a
    sector is null where its own sector time is missing or not positive.
    ``loss_to_theoretical_ms`` is the lap time minus the sum of the three
    bests (null if any best is missing).  The bests come from one
    unordered window per (session, driver): one driver's laps of a session.
    """
    laps = inputs.clean_laps(spark, data_dir).where(valid_lap())
    driver = Window.partitionBy("SessionKey", "DriverNumber")

    def positive(c: str) -> Column:
        return F.when(F.col(c) > 0, F.col(c))

    bests = {k: F.min(positive(f"Sector{k}Time")).over(driver) for k in (1, 2, 3)}
    return laps.select(
        "SessionKey", "DriverNumber", "LapNumber", "LapTime",
        *[(positive(f"Sector{k}Time") - bests[k]).alias(f"loss_s{k}") for k in (1, 2, 3)],
        (F.col("LapTime") - (bests[1] + bests[2] + bests[3])).alias("loss_to_theoretical_ms"),
    )


SECTOR_TIME_LOSS_SQL = """
WITH l AS (
  SELECT * FROM (SELECT DISTINCT * FROM laps) WHERE LapTime IS NOT NULL AND LapTime > 0 AND IsAccurate
),
b AS (
  SELECT SessionKey, DriverNumber,
         min(CASE WHEN Sector1Time > 0 THEN Sector1Time END) AS b1,
         min(CASE WHEN Sector2Time > 0 THEN Sector2Time END) AS b2,
         min(CASE WHEN Sector3Time > 0 THEN Sector3Time END) AS b3
  FROM l GROUP BY SessionKey, DriverNumber
)
SELECT l.SessionKey, l.DriverNumber, l.LapNumber, l.LapTime,
       CASE WHEN Sector1Time > 0 THEN Sector1Time END - b1 AS loss_s1,
       CASE WHEN Sector2Time > 0 THEN Sector2Time END - b2 AS loss_s2,
       CASE WHEN Sector3Time > 0 THEN Sector3Time END - b3 AS loss_s3,
       l.LapTime - (b1 + b2 + b3) AS loss_to_theoretical_ms
FROM l JOIN b USING (SessionKey, DriverNumber)
"""
"""Per valid lap, sector and lap time lost against the driver's best sectors of the session."""
