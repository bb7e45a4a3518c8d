"""Headed CSV snapshots of stored tables, and reading them back by header name.

Snapshots are written one folder per table and session, so writing a
session again replaces its old snapshot and leaves the others.  The text
format is fixed: comma-separated with a header line, ``NA`` for null,
``TRUE``/``FALSE`` for booleans, numbers in plain decimal notation (never an
exponent) and timestamps as ISO-8601 UTC.  Reading binds columns by header
name, in any order, and converts text by the declared schema.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampType,
)

from pitwall.functions.scalars import parse_double, parse_millis

NULL_TEXT = "NA"
SNAPSHOT_PARTITION = "snapshot_session"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

FILES_PER_SESSION = 4
"""Rows are written from where they lie if that gives a session no more files than this on average."""

OPEN_FILES = 64
"""Most snapshot files that one task writes side by side; it sorts its rows by session only if it has more sessions."""


def _plain_decimal(c: Column) -> Column:
    """A finite double as plain decimal text: its shortest digits, with the exponent worked into the point.

    ``1.5E20`` becomes ``150000000000000000000.0`` and ``1.0E-10`` becomes
    ``0.0000000001``; values already written without an exponent are kept.
    """
    text = c.cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(text, "^-", "")
    mantissa = F.substring_index(body, "E", 1)
    exponent = F.substring_index(body, "E", -1).cast("int")
    whole = F.substring_index(mantissa, ".", 1)
    digits = F.concat(whole, F.substring_index(mantissa, ".", -1))
    point = F.length(whole) + exponent
    # Point at or past the last digit: pad with zeros.  Inside the digits: split.  Before them: lead with zeros.
    shifted = (
        F.when(point >= F.length(digits), F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits)), F.lit(".0")))
        .when(point > 0, F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
    )
    trimmed = F.regexp_replace(F.regexp_replace(shifted, "^0+([0-9])", "$1"), r"(\.[0-9]*?[0-9])0+$", "$1")
    return F.when(text.contains("E"), F.concat(sign, trimmed)).otherwise(text)


def as_snapshot_text(df: DataFrame) -> DataFrame:
    """Columns rendered in the snapshot text format (timestamps are left to the CSV writer)."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, BooleanType):
            c = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), c.cast("string")).otherwise(_plain_decimal(c))
        elif isinstance(field.dataType, DecimalType):
            c = c.cast("string")
        out.append(c.alias(field.name))
    return df.select(*out)


def near_session(df: DataFrame, session_column: str = "SessionKey") -> DataFrame:
    """``df`` with each session's rows in few partitions: as it lies if that is so already, else shuffled by session.

    Tables that were landed session by session need no shuffle.  Finding out
    reads the session column alone.
    """
    places = df.select(F.col(session_column).alias("session"), F.spark_partition_id().alias("part")).distinct()
    files, sessions, parts = places.agg(F.count(F.lit(1)), F.count_distinct("session"), F.count_distinct("part")).first()
    # A session too large for one partition goes on in the next, so each partition may add a file.
    return df if files <= FILES_PER_SESSION * sessions + parts else df.hint("rebalance", F.col(session_column))


@contextmanager
def _files_side_by_side(spark: SparkSession, files: int):
    """Within this, writes keep up to ``files`` partition folders' files open instead of sorting all rows by folder."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, files)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_snapshot(df: DataFrame, path: str, session_column: str = "SessionKey") -> None:
    """Write ``df`` as headed CSV under ``path``, one folder per session, replacing those sessions' old files.

    Each session gets a few files and not one from every task: rows that are
    scattered are brought together by session first (:func:`near_session`).
    """
    text = as_snapshot_text(near_session(df, session_column)).withColumn(SNAPSHOT_PARTITION, F.col(session_column))
    with _files_side_by_side(df.sparkSession, OPEN_FILES):
        (
            text.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("header", True)
            .option("nullValue", NULL_TEXT)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("timeZone", "UTC")
            .partitionBy(SNAPSHOT_PARTITION)
            .csv(path)
        )


def read_snapshot_text(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot files as text columns named by their headers (the session folder column included)."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("nullValue", NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _from_text(raw: Column, dtype) -> Column:
    if dtype.simpleString() == "string":
        return F.when((raw != "") & (raw != NULL_TEXT), raw)
    blank = (F.trim(raw) == F.lit("")) | (raw == F.lit(NULL_TEXT))
    text = F.when(~blank, F.trim(raw))
    if isinstance(dtype, (LongType, IntegerType, ShortType)):
        return parse_millis(text).try_cast(dtype.simpleString())
    if isinstance(dtype, (DoubleType, FloatType)):
        return parse_double(text).cast(dtype.simpleString())
    if isinstance(dtype, BooleanType):
        return F.upper(text).try_cast("boolean")
    if isinstance(dtype, TimestampType):
        return F.try_to_timestamp(text)
    return text.cast(dtype.simpleString())


def bind_by_name(text: DataFrame, schema: StructType) -> DataFrame:
    """Typed columns of ``schema`` taken from text columns by name; unknown columns ignored, missing ones null."""
    present = {c.lower(): c for c in text.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(_from_text(F.col(f"`{source}`"), field.dataType).alias(field.name))
    return text.select(*cols)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV snapshots back into ``schema``'s columns and types, binding by header name."""
    return bind_by_name(read_snapshot_text(spark, path), schema)
