"""Shared pieces of the streaming jobs: folders, running to completion, landing rows once, keeping the newest version of rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from pitwall.operators.dedup import place_rows
from pitwall.session import checkpoint_dir, dataset_store
from pitwall.sources.store import write_sessions
from pitwall.sources.tables import stream_path


def job_dirs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of streaming job ``name`` over ``data_dir``."""
    checkpoint_dir(spark)
    root = dataset_store(spark, data_dir, "streams", name)
    return f"{root}/table", f"{root}/checkpoint"


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as needed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_table_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def read_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` read as a file stream (optionally a few files per micro-batch)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(stream_path(data_dir, name))


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch", LongType())])


SESSION_PARTS = 4
"""Parts that the rows of one session are dealt over when they are landed."""


def _of_sessions(sessions) -> Column:
    """Condition for rows of ``sessions``, of which None stands for rows of no session."""
    known = F.col("SessionKey").isin([s for s in sessions if s is not None])
    return known | F.col("SessionKey").isNull() if None in sessions else known


def land_rows(spark: SparkSession, data_dir: str, job: str, name: str, schema: StructType, use, files_per_batch: int | None = None) -> None:
    """Store each streamed row of table ``name`` once and call ``use(stored, batch_id)`` after every micro-batch with new rows.

    ``stored`` holds all rows stored so far for the micro-batch's sessions.

    Rows are compared on every column with those stored already for their
    sessions, so no row is too late to count and no streaming state is kept.
    The sessions of a micro-batch are listed once, with their numbers of rows,
    and the store is read for these sessions alone.
    Rows are shuffled once, by session and a part of it, which finds the
    repeats and leaves each session in a few files.
    A micro-batch writes partitions of its own, which a restart writes again:
    stopping at any point loses and repeats nothing.
    """
    table, checkpoint = job_dirs(spark, data_dir, job)
    path = f"{table}_rows"
    names = schema.fieldNames()
    landed = _with_batch(schema)

    def land(batch: DataFrame, batch_id: int) -> None:
        sizes = dict(batch.groupBy("SessionKey").count().collect())
        total = sum(sizes.values())
        rows = batch.select(*names, F.lit(False).alias("stored"))
        stored = read_table_or_none(batch.sparkSession, path, landed)
        if stored is not None:
            earlier = stored.where(_of_sessions(sizes) & (F.col("batch") != batch_id))
            total += earlier.count()
            rows = rows.unionByName(earlier.select(*names, F.lit(True).alias("stored")))
        parted = rows.withColumn("part", F.pmod(F.xxhash64(*names), F.lit(SESSION_PARTS)))
        placed = place_rows(parted, "SessionKey", "part", total=total)
        new = placed.groupBy(*names, "part").agg(F.max("stored").alias("stored")).where(~F.col("stored"))
        write_sessions(
            new.select(*names, F.lit(batch_id).cast("long").alias("batch")), path, ("SessionKey", "batch"), together=True
        )
        stored = read_table_or_none(batch.sparkSession, path, landed)
        if stored is not None and not stored.where(F.col("batch") == batch_id).isEmpty():
            use(stored.where(_of_sessions(sizes)), batch_id)

    run_until_caught_up(read_stream(spark, data_dir, name, schema, files_per_batch).writeStream.foreachBatch(land), checkpoint)


def add_updates(path: str, updates: DataFrame, batch_id: int) -> None:
    """Store a micro-batch's updated rows in partitions of its own, next to the versions they replace.

    Nothing stored earlier is touched, so a stop at any point loses no row, and
    the restarted micro-batch writes the same partitions again.
    """
    write_sessions(updates.withColumn("batch", F.lit(batch_id).cast("long")), path, ("SessionKey", "batch"))


def stored_updates(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """All versions that :func:`add_updates` stored, with their ``batch``, or None if there are none yet."""
    return read_table_or_none(spark, path, _with_batch(schema))


def latest_rows(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The newest version of every row that :func:`add_updates` stored, by ``keys``."""
    stored = stored_updates(spark, path, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    rest = [c for c in schema.fieldNames() if c not in keys]
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("newest"))
    return newest.select(*keys, "newest.*").select(*schema.fieldNames())
