"""Global row positions without a single-partition window.

Numbering every row of a table in one order uses Spark's own global sort:
the sort range-partitions rows on sampled quantiles of the order, so even a
session holding a large share of all rows is split over many tasks.  Each
sorted partition then numbers its rows in place, and the rows are shifted by
the number of rows in all earlier partitions.  Only the partition counts
(one row per partition, bounded by the number of shuffle partitions, not by
the data) pass through an unpartitioned window and a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import checkpoint_dir

_ROW_BITS = 33
"""``monotonically_increasing_id`` puts the partition index above the lower 33 bits."""


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row of ``df`` in ``order``.

    The sorted rows, with their partition index and in-partition id, are
    checkpointed to the session's checkpoint folder, so the partition counts
    and the rows they shift come from one and the same sort.
    """
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"))
        .checkpoint()
    )
    offsets = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    within = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (
        ranged.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(name, (F.col("_offset") + within + F.lit(1)).cast("long"))
        .drop("_part", "_id", "_offset")
    )
