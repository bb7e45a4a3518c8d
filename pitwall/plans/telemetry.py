"""Lap-aligned telemetry jobs: lap and sector matching, sector and lap summaries, dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators import alignment, metrics, selection
from pitwall.operators.stints import number_stints
from pitwall.plans import inputs
from pitwall.plans.laps import STINTS_CTE, valid_lap
from pitwall.plans.store import save
from pitwall.schemas import LAPS, CAR_DATA
from pitwall.sources import tables
from pitwall.operators.dedup import distinct_rows

SUMMARY_COLUMNS = (
    "SessionKey",
    "DriverNumber",
    "LapNumber",
    "LapTime",
    "Compound",
    "TyreLife",
    "Team",
    "Sector",
    "PitInLap",
    "PitOutLap",
    *metrics.SECTOR_MEASURES[:4],
    "SectorMeanT2B",
    "SectorPropLift",
    "SectorMeanRPM",
    "SectorMeanGear",
    "SectorWeight",
    "PosPush",
)


def lap_telemetry_of(laps: DataFrame, samples: DataFrame, bin_ms: int = alignment.DEFAULT_BIN_MS) -> DataFrame:
    """Lap telemetry of prepared inputs: repeat-free laps and brake-scaled samples."""
    return alignment.lap_telemetry(laps, samples, bin_ms=bin_ms)


def lap_telemetry(spark: SparkSession, data_dir: str, *, bin_ms: int = alignment.DEFAULT_BIN_MS) -> DataFrame:
    """Every repeat-free car sample matched to the laps of its car whose span contains it."""
    return lap_telemetry_of(
        inputs.clean_laps(spark, data_dir), inputs.braked_samples(spark, data_dir), bin_ms
    )


def sector_telemetry_of(laps: DataFrame, samples: DataFrame, bin_ms: int = alignment.DEFAULT_BIN_MS) -> DataFrame:
    return alignment.label_sectors(lap_telemetry_of(laps, samples, bin_ms))


def sector_telemetry(spark: SparkSession, data_dir: str, *, bin_ms: int = alignment.DEFAULT_BIN_MS) -> DataFrame:
    """Lap-matched samples labelled with the sector of their lap."""
    rows = sector_telemetry_of(
        inputs.clean_laps(spark, data_dir), inputs.braked_samples(spark, data_dir), bin_ms
    )
    return rows.select(
        "SessionKey", "DriverNumber", "LapNumber", "SessionTime", *alignment.SAMPLE_CHANNELS, "Sector"
    )


def sector_summary_of(laps: DataFrame, samples: DataFrame, bin_ms: int = alignment.DEFAULT_BIN_MS) -> DataFrame:
    return metrics.sector_summary(sector_telemetry_of(laps, samples, bin_ms)).select(*SUMMARY_COLUMNS)


def sector_summary(spark: SparkSession, data_dir: str, *, bin_ms: int = alignment.DEFAULT_BIN_MS) -> DataFrame:
    """Throttle, brake, coasting, engine-speed and gear measures per lap and sector, all drivers."""
    return sector_summary_of(
        inputs.clean_laps(spark, data_dir), inputs.braked_samples(spark, data_dir), bin_ms
    )


def lap_summary_of(laps: DataFrame, samples: DataFrame, bin_ms: int = alignment.DEFAULT_BIN_MS) -> DataFrame:
    return metrics.lap_summary(sector_summary_of(laps, samples, bin_ms))


def lap_summary(spark: SparkSession, data_dir: str, *, bin_ms: int = alignment.DEFAULT_BIN_MS) -> DataFrame:
    """Sector rows of all drivers with the sample-weighted lap means added to each row."""
    return lap_summary_of(
        inputs.clean_laps(spark, data_dir), inputs.braked_samples(spark, data_dir), bin_ms
    )


def selected_lap_summary(
    spark: SparkSession, data_dir: str, drivers=None
) -> DataFrame:
    """Lap summary of a driver selection (lazy; the selection reaches both scans)."""
    laps = selection.select_drivers(inputs.clean_laps(spark, data_dir), drivers)
    samples = selection.select_drivers(inputs.braked_samples(spark, data_dir), drivers, "CarNumber")
    return lap_summary_of(laps, samples)


def driver_sector_lap_summary(
    spark: SparkSession, data_dir: str, *, drivers=None
) -> DataFrame:
    """Dashboard job: the sector and lap summary of a driver selection, stored and returned.

    ``drivers`` holds driver numbers as ints or numeric strings; ``None``
    selects everyone and an empty list nobody.  Every selection is stored in
    a folder of its own.  Each lap's values depend only
    on that lap, so a selection never changes a selected driver's rows.
    """
    summary = selected_lap_summary(spark, data_dir, drivers)
    return save(summary, spark, data_dir, f"driver_sector_lap_summary/{selection.selection_label(drivers)}")


def driver_sector_analysis(
    spark: SparkSession, data_dir: str, *, drivers=None
) -> DataFrame:
    """Script job from raw laps and samples to the sector summary of a driver selection.

    Loads laps and samples by their declared schemas, numbers stints for all
    drivers and stores that table (before any selection, so numbering sees
    every lap), then stores and returns the selected drivers' sector summary.
    """
    laps = distinct_rows(spark.read.schema(LAPS).parquet(tables.table_path(data_dir, "laps")))
    samples = alignment.scale_brake(
        distinct_rows(spark.read.schema(CAR_DATA).parquet(tables.table_path(data_dir, "car_data")))
    )
    save(number_stints(laps), spark, data_dir, "driver_sector_analysis_stints")
    chosen_laps = selection.select_drivers(laps, drivers)
    chosen_samples = selection.select_drivers(samples, drivers, "CarNumber")
    summary = sector_summary_of(chosen_laps, chosen_samples)
    return save(summary, spark, data_dir, f"driver_sector_analysis/{selection.selection_label(drivers)}")


LAP_TELEMETRY_SQL = """
WITH l AS (SELECT DISTINCT * FROM laps),
s AS (SELECT DISTINCT * FROM car_data)
SELECT l.SessionKey, l.DriverNumber, l.LapNumber, l.LapTime, l.LapStartTime,
       l.Sector1SessionTime, l.Sector2SessionTime, l.Sector3SessionTime,
       l.PitOutTime, l.PitInTime, l.Compound, l.TyreLife, l.Team,
       s.SessionTime, s.Throttle, CAST(s.Brake AS DOUBLE) * 100.0 AS Brake, s.RPM, s.nGear
FROM l JOIN s
  ON l.SessionKey = s.SessionKey AND l.DriverNumber = s.CarNumber
 AND s.SessionTime >= l.LapStartTime AND s.SessionTime < l.Sector3SessionTime
"""
"""Every repeat-free sample inside the half-open span of a lap of its car."""

SECTOR_TELEMETRY_SQL = f"""
SELECT SessionKey, DriverNumber, LapNumber, SessionTime, Throttle, Brake, RPM, nGear,
       CAST(CASE WHEN Sector1SessionTime IS NULL OR SessionTime < Sector1SessionTime THEN 1
                 WHEN SessionTime < Sector2SessionTime THEN 2
                 WHEN Sector2SessionTime IS NOT NULL THEN 3 END AS INTEGER) AS Sector
FROM ({LAP_TELEMETRY_SQL}) t
"""
"""Lap telemetry labelled with sectors from the lap's two cut points."""

SECTOR_SUMMARY_SQL = f"""
WITH t AS (
  SELECT *, CAST(CASE WHEN Sector1SessionTime IS NULL OR SessionTime < Sector1SessionTime THEN 1
                      WHEN SessionTime < Sector2SessionTime THEN 2
                      WHEN Sector2SessionTime IS NOT NULL THEN 3 END AS INTEGER) AS Sector
  FROM ({LAP_TELEMETRY_SQL}) lt
),
g AS (
  SELECT SessionKey, DriverNumber, LapNumber, LapTime, Compound, TyreLife, Team, Sector,
    bool_or(PitInTime IS NOT NULL) AS PitInLap,
    bool_or(PitOutTime IS NOT NULL) AS PitOutLap,
    CASE WHEN count(Throttle) = count(*) THEN avg(Throttle) END AS SectorMeanThrottle,
    CASE WHEN count(Throttle) = count(*) THEN avg(CAST(Throttle >= 95 AS DOUBLE)) END AS SectorMeanThrottleMax,
    CASE WHEN count(Brake) = count(*) THEN avg(Brake) END AS SectorMeanBrake,
    CASE WHEN count(Brake) = count(*) THEN avg(CAST(Brake >= 95 AS DOUBLE)) END AS SectorMeanBrakeMax,
    CASE WHEN count((Throttle < 5) AND (Brake < 5)) = count(*)
         THEN avg(CAST((Throttle < 5) AND (Brake < 5) AS DOUBLE)) END AS SectorPropLift,
    CASE WHEN count(RPM) = count(*) THEN avg(RPM) END AS SectorMeanRPM,
    CASE WHEN count(nGear) = count(*) THEN avg(nGear) END AS SectorMeanGear,
    count(*) AS SectorWeight
  FROM t
  GROUP BY SessionKey, DriverNumber, LapNumber, LapTime, Compound, TyreLife, Team, Sector
)
SELECT SessionKey, DriverNumber, LapNumber, LapTime, Compound, TyreLife, Team, Sector,
       PitInLap, PitOutLap, SectorMeanThrottle, SectorMeanThrottleMax, SectorMeanBrake,
       SectorMeanBrakeMax,
       CASE WHEN SectorMeanBrake <= 0 THEN CAST('inf' AS DOUBLE)
            WHEN SectorMeanBrake IS NOT NULL THEN SectorMeanThrottle / SectorMeanBrake END AS SectorMeanT2B,
       SectorPropLift, SectorMeanRPM, SectorMeanGear, SectorWeight,
       (NOT PitInLap) AND (NOT PitOutLap) AS PosPush
FROM g
"""
"""Sector measures per lap and sector for all drivers."""


def _lap_mean_sql(sector: str, lap: str) -> str:
    w = "OVER (PARTITION BY SessionKey, DriverNumber, LapNumber)"
    return (
        f"CASE WHEN count({sector}) {w} = count(*) {w} "
        f"THEN sum({sector} * SectorWeight) {w} / sum(SectorWeight) {w} END AS {lap}"
    )


LAP_SUMMARY_SQL = (
    "SELECT *, "
    + ", ".join(_lap_mean_sql(s, lap) for s, lap in zip(metrics.SECTOR_MEASURES, metrics.LAP_MEASURES))
    + f" FROM ({SECTOR_SUMMARY_SQL}) ss"
)
"""Sector rows with the eight sample-weighted lap means."""

DRIVER_SECTOR_LAP_SUMMARY_SQL = LAP_SUMMARY_SQL
"""The stored lap summary without a driver selection."""

DRIVER_SECTOR_ANALYSIS_SQL = SECTOR_SUMMARY_SQL
"""The stored sector summary without a driver selection."""


STINT_TELEMETRY_COLUMNS = (
    "SessionKey", "DriverNumber", "Stint_Actual", "push_laps", "samples", "mean_throttle",
    "full_throttle_share", "mean_brake", "full_brake_share", "lift_share",
)


def stint_telemetry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver stint: how its push laps were driven, to compare driving across tyre stints.

    Stints are numbered over all of a driver's repeat-free laps first; then
    the samples of the stint's push laps (neither pit time set) are matched
    by the lap interval join.  Measures are sample-weighted over the matched
    samples, skipping unknown values: mean throttle and brake (0/100 scale),
    shares at 95 or more, and the coasting share (both pedals below 5).
    ``push_laps`` counts distinct lap numbers with at least one sample.

    Aggregation runs in two levels, samples to laps then laps to stints, so
    the partial aggregation shrinks the matched samples before any shuffle.
    """
    numbered = inputs.stint_laps(spark, data_dir)
    push = numbered.where(F.col("PitInTime").isNull() & F.col("PitOutTime").isNull())
    matched = alignment.lap_telemetry(
        push,
        inputs.braked_samples(spark, data_dir),
        lap_columns=("DriverNumber", "LapNumber", "LapStartTime", "Sector3SessionTime", "Stint_Actual"),
        sample_columns=("Throttle", "Brake"),
    )
    th, br = F.col("Throttle"), F.col("Brake")
    shares = {
        "full_throttle": (th >= F.lit(95)).cast("double"),
        "full_brake": (br >= F.lit(95)).cast("double"),
        "lift": ((th < F.lit(5)) & (br < F.lit(5))).cast("double"),
    }
    parts = {"throttle": th, "brake": br, **shares}
    per_lap = matched.groupBy("SessionKey", "DriverNumber", "Stint_Actual", "LapNumber").agg(
        F.count(F.lit(1)).alias("samples"),
        *[F.sum(c).alias(f"_sum_{n}") for n, c in parts.items()],
        *[F.count(c).alias(f"_n_{n}") for n, c in parts.items()],
    )

    def weighted(n):
        return F.sum(f"_sum_{n}") / F.sum(f"_n_{n}")

    return per_lap.groupBy("SessionKey", "DriverNumber", "Stint_Actual").agg(
        F.count_distinct("LapNumber").alias("push_laps"),
        F.sum("samples").alias("samples"),
        weighted("throttle").alias("mean_throttle"),
        weighted("full_throttle").alias("full_throttle_share"),
        weighted("brake").alias("mean_brake"),
        weighted("full_brake").alias("full_brake_share"),
        weighted("lift").alias("lift_share"),
    ).select(*STINT_TELEMETRY_COLUMNS)


STINT_TELEMETRY_SUMMARY_SQL = f"""
WITH {STINTS_CTE},
s AS (SELECT DISTINCT * FROM car_data),
t AS (
  SELECT st.SessionKey, st.DriverNumber, st.Stint_Actual, st.LapNumber,
         s.Throttle, CAST(s.Brake AS DOUBLE) * 100.0 AS Brake
  FROM st JOIN s
    ON st.SessionKey = s.SessionKey AND st.DriverNumber = s.CarNumber
   AND s.SessionTime >= st.LapStartTime AND s.SessionTime < st.Sector3SessionTime
  WHERE st.PitInTime IS NULL AND st.PitOutTime IS NULL
)
SELECT SessionKey, DriverNumber, Stint_Actual, count(DISTINCT LapNumber) AS push_laps, count(*) AS samples,
       avg(Throttle) AS mean_throttle,
       avg(CAST(Throttle >= 95 AS DOUBLE)) AS full_throttle_share,
       avg(Brake) AS mean_brake,
       avg(CAST(Brake >= 95 AS DOUBLE)) AS full_brake_share,
       avg(CAST(Throttle < 5 AND Brake < 5 AS DOUBLE)) AS lift_share
FROM t GROUP BY SessionKey, DriverNumber, Stint_Actual
"""
"""Push-lap driving measures per driver stint over the lap-matched, repeat-free samples."""


FASTEST_LAP_CHANNELS = ("Speed", "Throttle", "Brake", "nGear", "RPM")


def fastest_lap_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples of each driver's fastest valid lap of every session, with elapsed time and distance.

    The fastest lap is the smallest lap time among the repeat-free valid laps
    (ties: smaller lap number, then earlier start), picked by an aggregation
    that combines map-side.  Its samples come from the lap interval join.
    ``elapsed_ms`` is the sample time minus the lap start; ``distance_m``
    integrates speed over the lap by trapezoids between consecutive samples
    (km/h to m/s), starting at 0 on the first sample; a step with an unknown
    speed at either end adds nothing.  The running sum is one window over
    the samples of one lap, ordered by time then speed so ties add the same.
    """
    laps = inputs.clean_laps(spark, data_dir).where(valid_lap())
    best = laps.groupBy("SessionKey", "DriverNumber").agg(
        F.min(F.struct("LapTime", "LapNumber", "LapStartTime", "Sector3SessionTime")).alias("b")
    ).select("SessionKey", "DriverNumber", "b.*")
    matched = alignment.lap_telemetry(
        best,
        inputs.braked_samples(spark, data_dir),
        lap_columns=("DriverNumber", "LapNumber", "LapTime", "LapStartTime", "Sector3SessionTime"),
        sample_columns=FASTEST_LAP_CHANNELS,
    )
    order = Window.partitionBy("SessionKey", "DriverNumber", "LapNumber").orderBy(
        "SessionTime", F.asc_nulls_first("Speed")
    )
    step = (
        (F.lag("Speed").over(order) + F.col("Speed")) / F.lit(2.0) / F.lit(3.6)
        * (F.col("SessionTime") - F.lag("SessionTime").over(order)) / F.lit(1000.0)
    )
    with_step = matched.withColumn("_step", F.coalesce(step, F.lit(0.0)))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return with_step.select(
        "SessionKey", "DriverNumber", "LapNumber", "LapTime", "SessionTime",
        (F.col("SessionTime") - F.col("LapStartTime")).alias("elapsed_ms"),
        *FASTEST_LAP_CHANNELS,
        F.sum("_step").over(running).alias("distance_m"),
    )


FASTEST_LAP_TELEMETRY_SQL = """
WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM laps) WHERE LapTime IS NOT NULL AND LapTime > 0 AND IsAccurate),
b AS (
  SELECT SessionKey, DriverNumber, LapTime, LapNumber, LapStartTime, Sector3SessionTime FROM (
    SELECT *, row_number() OVER (PARTITION BY SessionKey, DriverNumber
                                 ORDER BY LapTime, LapNumber, LapStartTime NULLS FIRST, Sector3SessionTime NULLS FIRST) AS rn
    FROM l) WHERE rn = 1
),
s AS (SELECT DISTINCT * FROM car_data),
m AS (
  SELECT b.SessionKey, b.DriverNumber, b.LapNumber, b.LapTime, b.LapStartTime, s.SessionTime,
         s.Speed, s.Throttle, CAST(s.Brake AS DOUBLE) * 100.0 AS Brake, s.nGear, s.RPM
  FROM b JOIN s ON b.SessionKey = s.SessionKey AND b.DriverNumber = s.CarNumber
   AND s.SessionTime >= b.LapStartTime AND s.SessionTime < b.Sector3SessionTime
),
st AS (
  SELECT *, coalesce(
      (lag(Speed) OVER w + Speed) / 2.0 / 3.6 * (SessionTime - lag(SessionTime) OVER w) / 1000.0, 0.0) AS step
  FROM m WINDOW w AS (PARTITION BY SessionKey, DriverNumber, LapNumber ORDER BY SessionTime, Speed NULLS FIRST)
)
SELECT SessionKey, DriverNumber, LapNumber, LapTime, SessionTime, SessionTime - LapStartTime AS elapsed_ms,
       Speed, Throttle, Brake, nGear, RPM,
       sum(step) OVER (PARTITION BY SessionKey, DriverNumber, LapNumber ORDER BY SessionTime, Speed NULLS FIRST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS distance_m
FROM st
"""
"""Samples of each driver's fastest valid lap with elapsed time and trapezoid-integrated distance."""
