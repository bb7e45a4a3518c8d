"""Removal of exact repeated rows.

Feeds re-send rows, so most jobs first drop rows that repeat another row in
every column.  ``distinct`` aggregates map-side before it shuffles, so even a
row copied a great many times is collapsed before it leaves its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PART = 500_000
"""Most rows that :func:`place_rows` means to leave in one partition."""


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df`` with exact whole-row repeats removed."""
    return df.distinct()


def place_rows(df: DataFrame, *keys: str, total: int | None = None) -> DataFrame:
    """``df`` dealt to partitions by ``keys``, as many as its number of rows asks for.

    Rows of timing data compress so well that partitions of a set size in bytes
    would hold more of them than a task has memory for.  They are counted
    unless their number is given as ``total``.
    """
    spark = df.sparkSession
    parts = -(-(df.count() if total is None else total) // ROWS_PER_PART)
    if parts <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
