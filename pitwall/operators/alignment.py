"""Matching car samples to laps and sectors.

The lap/sample match is an interval join: a sample belongs to every lap of
its car in the same session whose span ``[LapStartTime, Sector3SessionTime)``
contains its ``SessionTime``.  An equi-join on session and car alone would
compare every lap of a car with every one of its samples.  Instead each lap
is spread over the fixed time bins it touches and the bin joins the key, so a
sample meets only the one or two laps near it, and no key grows with session
length.  A sample lies in exactly one bin, so nothing is matched twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.scalars import flag_to_percent
from pitwall.operators.dedup import place_rows
from pitwall.schemas import SESSION_KEYS

DEFAULT_BIN_MS = 60_000
"""Width of the time bins used as an extra join key (one minute of session clock)."""

LAST_BIN = 1440
"""All times from this bin on (a day of session clock) share one bin, as do all before 0.

So a corrupt lap end, however late, spreads its lap over no more bins than this.
"""

TIME_BIN = "_bin"

LAP_COLUMNS = (
    "DriverNumber",
    "LapNumber",
    "LapTime",
    "LapStartTime",
    "Sector1SessionTime",
    "Sector2SessionTime",
    "Sector3SessionTime",
    "PitOutTime",
    "PitInTime",
    "Compound",
    "TyreLife",
    "Team",
)
"""Lap columns carried onto each matched sample."""

SAMPLE_CHANNELS = ("Throttle", "Brake", "RPM", "nGear")


def scale_brake(samples: DataFrame) -> DataFrame:
    """Samples with ``Brake`` on a 0/100 scale (true 100.0, false 0.0, null null)."""
    return samples.withColumn("Brake", flag_to_percent("Brake"))


def time_bin(time, bin_ms: int = DEFAULT_BIN_MS):
    """The time bin of a session time."""
    return F.least(F.greatest(F.floor(time / F.lit(bin_ms)), F.lit(0)), F.lit(LAST_BIN))


def place_samples(samples: DataFrame) -> DataFrame:
    """Samples dealt to partitions by session, car and time bin, which they keep as a column.

    Whatever compares whole rows or matches laps afterwards finds them
    together, so the samples are shuffled this once.
    """
    return place_rows(samples.withColumn(TIME_BIN, time_bin(F.col("SessionTime"))), "SessionKey", "CarNumber", TIME_BIN)


def lap_bins(laps: DataFrame, bin_ms: int = DEFAULT_BIN_MS) -> DataFrame:
    """Laps with their :data:`TIME_BIN`, one row per time bin the lap's span touches.

    Laps with a null bound or an empty span cover no sample and are dropped.
    """
    start, end = F.col("LapStartTime"), F.col("Sector3SessionTime")
    bins = F.sequence(time_bin(start, bin_ms), time_bin(end - F.lit(1), bin_ms))
    return laps.where(start.isNotNull() & end.isNotNull() & (end > start)).withColumn(TIME_BIN, F.explode(bins))


def lap_telemetry(
    laps: DataFrame,
    samples: DataFrame,
    *,
    session_keys=SESSION_KEYS,
    lap_columns=LAP_COLUMNS,
    sample_columns=SAMPLE_CHANNELS,
    bin_ms: int = DEFAULT_BIN_MS,
    keep_bin: bool = False,
) -> DataFrame:
    """Every (lap, sample) pair of the same session and car with the sample inside the lap.

    ``LapStartTime <= SessionTime < Sector3SessionTime``: start inclusive and
    end exclusive, so a sample on a shared boundary goes to the later lap; a
    sample inside two overlapping laps appears once for each.  Null keys never
    match.  The inputs are used as given (remove repeats and scale the brake
    first where needed).  With ``keep_bin`` the pairs keep their :data:`TIME_BIN`,
    by which they lie together.
    """
    keys = list(session_keys)
    lap_side = lap_bins(laps.select(*keys, *lap_columns), bin_ms)
    placed = TIME_BIN in samples.columns and bin_ms == DEFAULT_BIN_MS
    bin_of = F.col(TIME_BIN) if placed else time_bin(F.col("SessionTime"), bin_ms)
    sample_side = (
        samples.where(F.col("SessionTime").isNotNull())
        .select(
            *keys,
            F.col("CarNumber").alias("DriverNumber"),
            "SessionTime",
            *sample_columns,
            bin_of.alias(TIME_BIN),
        )
    )
    joined = lap_side.join(sample_side, [*keys, "DriverNumber", TIME_BIN], "inner").where(
        (F.col("SessionTime") >= F.col("LapStartTime"))
        & (F.col("SessionTime") < F.col("Sector3SessionTime"))
    )
    return joined.select(*keys, *lap_columns, "SessionTime", *sample_columns, *([TIME_BIN] if keep_bin else []))


def sector_of(time="SessionTime", cut1="Sector1SessionTime", cut2="Sector2SessionTime"):
    """Sector (1, 2, 3 or null) of a sample time within its lap.

    1 if the first cut point is null or the time is before it; else 2 if the
    time is before the second cut point; else 3 if the second cut point is
    known; else null.  A sample exactly on a cut point goes to the later
    sector, and a missing second cut point leaves the rest of the lap unknown.
    """
    t, s1, s2 = F.col(time), F.col(cut1), F.col(cut2)
    return (
        F.when(s1.isNull() | (t < s1), F.lit(1))
        .when(t < s2, F.lit(2))
        .when(s2.isNotNull(), F.lit(3))
        .cast("int")
    )


def label_sectors(telemetry: DataFrame) -> DataFrame:
    """Lap telemetry with a ``Sector`` column from each lap's two cut points."""
    return telemetry.withColumn("Sector", sector_of())
