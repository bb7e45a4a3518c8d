"""Helpers the text operators share: word rules, helper column names and stored intermediate tables."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import checkpoint_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than the six ASCII white-space characters."""


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    Expressions used inside a higher-order function are otherwise evaluated
    again for every array element.
    """
    return F.transform(F.array(value), body).getItem(0)


BLOCK_CHARACTERS = 8_000_000


def text_blocks(texts: list, size: int = BLOCK_CHARACTERS):
    """Cut a list of texts into lists of about ``size`` characters, at least one text each, to bound a task's memory."""
    block, characters = [], 0
    for text in texts:
        block.append(text)
        characters += len(text)
        if characters >= size:
            yield block
            block, characters = [], 0
    if block:
        yield block


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_deleted(spark: SparkSession):
    """Let Spark delete the shuffle files of each job in this block when the job ends, not at some later garbage collection.

    For jobs whose result is written or read once; repeating an action on one
    data frame would shuffle again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the session's shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but compressed and by column, for
    tables that carry whole texts.  Each call uses a new folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    with shuffles_deleted(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


LARGE_GROUPS = 1000
"""A group is large with more than one part in this many of all rows, so there are never more large groups than this."""


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str) -> DataFrame:
    """Add the columns of ``groups`` (one row per ``key``, with the number of ``rows`` it has in ``size``) to ``rows``.

    Large groups reach the rows by broadcast, all others by a shuffle on the
    key.  Rows of large groups take part in that shuffle too, but dealt by
    ``spread_by``, so no task gets a large group whole.  Rows without a group
    get nulls.  The added columns must have names that ``rows`` does not use.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    added = [c for c in groups.columns if c != key]
    large, other, part = (free_name(rows, name) for name in ("large", "other", "part"))
    values = F.struct(*added)
    broadcast = F.broadcast(groups.where(F.col(size) * LARGE_GROUPS > total).select(key, values.alias(large)))
    zero = (F.col(size) < 0).cast("int")  # a literal would drop out of the join's keys
    shuffled = groups.select(key, values.alias(other), zero.alias(part))
    dealt = F.when(F.col(large).isNull(), 0).otherwise(F.pmod(F.xxhash64(spread_by), F.lit(1_000_003)).cast("int") + 1)
    found = rows.join(broadcast, key, "left").withColumn(part, dealt).join(shuffled, [key, part], "left")
    value = F.coalesce(large, other)
    return found.select(*rows.columns, *[value[c].alias(c) for c in added])
