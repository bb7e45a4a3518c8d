"""As-of join: attach to each row the latest reading at or before its time, in the same session.

Rows and readings are merged into one time-ordered sequence and each row
takes the last reading seen so far (a running ``last`` with ``ignorenulls``),
so no row is paired with more than one reading.  The sequence is not one per
session but one per (session, time chunk): a session holding a large share
of all rows is spread over many tasks.  Each chunk starts from a seed, the
latest reading of all earlier chunks, found from a summary with one row per
(session, chunk) that has rows or readings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 600_000
"""Width of the time chunks that split a session's sequence (ten minutes of session clock in ms)."""


def asof_latest(
    rows: DataFrame,
    readings: DataFrame,
    *,
    keys: list[str],
    row_time: str,
    reading_time: str,
    reading_columns: list[str],
    prefer: list[str] | None = None,
    prefix: str = "_r_",
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """``rows`` with the latest reading whose time is <= ``row_time``.

    Among readings at the same time the one that sorts last by the
    ``prefer`` columns (ascending, nulls first) wins.  Readings with a null
    key or time never match.  Reading columns arrive as ``reading_columns``,
    plus ``<prefix>time`` holding the reading's time; a null row time or no
    earlier reading gives nulls.
    """
    pref = list(prefer or [])
    row_cols = rows.columns
    rank = F.struct(F.col(reading_time).alias("t"), *[F.col(c).alias(f"p{i}") for i, c in enumerate(pref)])
    packed = F.struct(*[F.col(c).alias(c) for c in [reading_time, *reading_columns]])
    usable = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys], F.col(reading_time).isNotNull())
    timed = readings.where(usable).select(
        *keys,
        F.floor(F.col(reading_time) / F.lit(chunk)).alias("_chunk"),
        rank.alias("_rank"),
        packed.alias("_reading"),
    )
    reading_type = timed.schema["_reading"].dataType
    rank_type = timed.schema["_rank"].dataType
    row_type = rows.select(F.struct(*row_cols).alias("r")).schema["r"].dataType

    timed_rows = rows.where(F.col(row_time).isNotNull()).select(
        *keys, F.floor(F.col(row_time) / F.lit(chunk)).alias("_chunk"), F.struct(*row_cols).alias("_row")
    )
    # Seed of each chunk with rows: the latest reading of all earlier chunks of its session.
    chunk_last = timed.groupBy(*keys, "_chunk").agg(F.max(F.struct("_rank", "_reading")).alias("_last"))
    last_type = chunk_last.schema["_last"].dataType
    wanted = timed_rows.select(*keys, "_chunk").distinct()
    summary = wanted.select(*keys, "_chunk", F.lit(0).alias("_is_reading"), F.lit(None).cast(last_type).alias("_last"))
    summary = summary.unionByName(chunk_last.select(*keys, "_chunk", F.lit(1).alias("_is_reading"), "_last"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk", "_is_reading").rowsBetween(Window.unboundedPreceding, -1)
    seeds = summary.withColumn("_seed", F.last("_last", ignorenulls=True).over(earlier)).where(
        (F.col("_is_reading") == 0) & F.col("_seed").isNotNull()
    )

    def tagged(frame, order, t, rank_col, reading, row):
        return frame.select(
            *keys, "_chunk", F.lit(order).alias("_order"), t.alias("_t"), rank_col.alias("_rank"),
            reading.alias("_reading"), row.alias("_row"),
        )

    no_reading, no_rank, no_row = (F.lit(None).cast(reading_type), F.lit(None).cast(rank_type), F.lit(None).cast(row_type))
    merged = reduce(
        DataFrame.unionByName,
        [
            tagged(seeds, 0, F.lit(None).cast("double"), no_rank, F.col("_seed._reading"), no_row),
            tagged(timed, 1, F.col("_rank.t").cast("double"), F.col("_rank"), F.col("_reading"), no_row),
            tagged(timed_rows, 2, F.col(f"_row.{row_time}").cast("double"), no_rank, no_reading, F.col("_row")),
        ],
    )
    # Order within a chunk: the seed, then by time with readings before rows at the same time.
    running = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(F.asc_nulls_first("_t"), F.expr("_order = 2"), F.asc("_rank"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = merged.withColumn("_latest", F.last("_reading", ignorenulls=True).over(running)).where(
        F.col("_order") == 2
    )
    found = matched.select(
        *[F.col("_row").getField(c).alias(c) for c in row_cols],
        *[F.col("_latest").getField(c).alias(c) for c in reading_columns],
        F.col("_latest").getField(reading_time).alias(f"{prefix}time"),
    )
    untimed = rows.where(F.col(row_time).isNull()).select(
        *row_cols,
        *[F.lit(None).cast(readings.schema[c].dataType).alias(c) for c in reading_columns],
        F.lit(None).cast(readings.schema[reading_time].dataType).alias(f"{prefix}time"),
    )
    return found.unionByName(untimed)
