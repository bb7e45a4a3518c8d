"""Raw telemetry packets: choosing the version that counts and turning sample lists into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_COLUMNS = ("Year", "Event", "Session", "SessionKey", "CarNumber")
SAMPLE_FIELDS = ("SessionTime", "RPM", "Speed", "nGear", "Throttle", "Brake", "DRS")
PACKET_KEY = ("SessionKey", "CarNumber", "packet_no")

NO_SAMPLES = "no_samples"
NO_TIMES = "no_sample_times"


def mark_packets(packets: DataFrame) -> DataFrame:
    """Packets with ``reason``: why one can't be used, or null if any of its samples has a ``SessionTime``."""
    timed = F.exists("samples", lambda s: s["SessionTime"].isNotNull())
    reason = F.when(F.coalesce(F.size("samples"), F.lit(0)) <= 0, NO_SAMPLES).when(~F.coalesce(timed, F.lit(False)), NO_TIMES)
    return packets.withColumn("reason", reason)


def quarantined_packets(packets: DataFrame) -> DataFrame:
    """Unusable packets with their id, session, car, number, time of sending and reason."""
    unusable = mark_packets(packets).where(F.col("reason").isNotNull())
    return unusable.select("packet_id", *SESSION_COLUMNS, "packet_no", "sent_at", "reason")


def replaced_packets(packets: DataFrame) -> DataFrame:
    """Key and ``packet_id`` of usable packets that were sent again later in a usable version (ties: larger id).

    Works on the packets' keys alone; a window holds the versions of one packet.
    """
    latest = Window.partitionBy(*PACKET_KEY).orderBy(F.desc("sent_at"), F.desc("packet_id"))
    usable = mark_packets(packets).where(F.col("reason").isNull()).select(*PACKET_KEY, "packet_id", "sent_at")
    return usable.withColumn("version", F.rank().over(latest)).where("version > 1").select(*PACKET_KEY, "packet_id").distinct()


def packet_samples(packets: DataFrame) -> DataFrame:
    """One row per distinct timed sample in the latest usable version of every packet.

    Only keys are compared to find replaced versions, which are few, so the
    sample lists stay where they are until they are rows.  Samples that
    neighbouring packets share appear once; values are as sent.
    """
    counted = packets.join(replaced_packets(packets), [*PACKET_KEY, "packet_id"], "left_anti")
    rows = counted.select(*SESSION_COLUMNS, F.explode("samples").alias("s")).where(F.col("s.SessionTime").isNotNull())
    return rows.select(*SESSION_COLUMNS, *[f"s.{field}" for field in SAMPLE_FIELDS]).distinct()
