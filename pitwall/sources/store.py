"""The session-partitioned store: partitioned writes, session scans and lap upserts.

Tables are Parquet datasets partitioned by session.  A job that brings some
sessions replaces only those (dynamic partition overwrite), so re-running it,
or restarting it after a failure, leaves the same table, and other sessions
are never touched.  A job that covers all sessions replaces the whole table.  Readers select sessions by partition columns, which Spark
turns into partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.schemas import LAP_KEY


def write_sessions(
    df: DataFrame, path: str, partition_by=("SessionKey",), whole_table: bool = False, together: bool = False
) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it contains, or with ``whole_table`` all of them.

    Rows are brought together by partition first, so that each gets a few
    files and not one from every task; large partitions are split again.
    Rows that lie ``together`` already are written as they lie.
    """
    (
        (df if together else df.hint("rebalance", *[F.col(c) for c in partition_by]))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole_table else "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def scan_session(spark: SparkSession, path: str, year=None, event=None, session=None, schema=None) -> DataFrame:
    """Rows of one session (by ``Year``, ``Event``, ``Session``; ``None`` means any), compared exactly."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    for name, value in (("Year", year), ("Event", event), ("Session", session)):
        if value is not None:
            df = df.where(F.col(name) == F.lit(value))
    return df


def _key_present():
    return F.col("SessionKey").isNotNull() & F.col("DriverNumber").isNotNull() & F.col("LapNumber").isNotNull()


def one_row_per_lap(rows: DataFrame) -> DataFrame:
    """For each lap key the row with the largest ``Time``; rows with a null key part stay, without repeats."""
    rest = [c for c in rows.columns if c not in LAP_KEY and c != "Time"]
    kept = (
        rows.where(_key_present())
        .groupBy(*LAP_KEY)
        .agg(F.max(F.struct("Time", *rest)).alias("w"))
        .select(*LAP_KEY, "w.*")
    )
    return kept.select(*rows.columns).unionByName(rows.where(~_key_present()).distinct())


def merge_laps(stored: DataFrame, batch: DataFrame, columns) -> DataFrame:
    """Merge a batch of lap records into stored laps by lap key (session, driver, lap).

    ``batch`` carries ``fetched_at`` and ``page_id``.  For each key in the
    batch the record fetched last wins (ties: larger page id, then larger
    ``Time``); keys only in ``stored`` keep their stored row (one per key, the
    one with the largest ``Time``).  Rows with a null key part are kept as
    they are.  The result is de-duplicated, so merging the same batch again
    changes nothing.
    """
    cols = list(columns)
    rest = [c for c in cols if c not in LAP_KEY]
    newest = (
        batch.where(_key_present())
        .groupBy(*LAP_KEY)
        .agg(F.max(F.struct("fetched_at", "page_id", "Time", *[c for c in rest if c != "Time"])).alias("w"))
        .select(*LAP_KEY, *[F.col(f"w.{c}").alias(c) for c in rest])
    )
    kept = (
        stored.where(_key_present())
        .join(newest.select(*LAP_KEY), list(LAP_KEY), "left_anti")
        .groupBy(*LAP_KEY)
        .agg(F.max(F.struct("Time", *[c for c in rest if c != "Time"])).alias("w"))
        .select(*LAP_KEY, *[F.col(f"w.{c}").alias(c) for c in rest])
    )
    loose = stored.where(~_key_present()).select(*cols).unionByName(batch.where(~_key_present()).select(*cols))
    return newest.select(*cols).unionByName(kept.select(*cols)).unionByName(loose.distinct())


def upsert_sessions(spark: SparkSession, path: str, batch: DataFrame, schema) -> DataFrame:
    """Merge ``batch`` into the lap table at ``path`` (of ``schema``), rewriting only the batch's sessions.

    The merged sessions are computed from the stored rows of those sessions
    and checkpointed (to the session's checkpoint folder) before the write,
    so the table is never read and overwritten in one plan.
    """
    stored = spark.read.schema(schema).parquet(path)
    sessions = batch.select("SessionKey").distinct()
    touched = stored.join(sessions, "SessionKey", "left_semi")
    merged = merge_laps(touched, batch, schema.fieldNames()).checkpoint(eager=True)
    write_sessions(merged, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
