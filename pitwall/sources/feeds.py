"""Raw feed pages: telling usable pages from broken ones and turning records into typed rows.

A page body should be a JSON array of objects.  Pages are checked and parsed
with Spark's JSON functions against declared record schemas; fields bind by
name, missing or null fields become null and extra fields are ignored.
Numbers may arrive as JSON numbers or as numeric text, so every numeric
field is read as text first and converted by :mod:`pitwall.functions`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from pitwall.functions.scalars import parse_double, parse_millis
from pitwall.schemas import LAP_RECORD_FIELDS, WEATHER_RECORD_FIELDS

LAP_FEED = "laps"
WEATHER_FEED = "weather"

NOT_ARRAY = "not_json_array"
NOT_OBJECTS = "not_array_of_objects"


def _text_schema(fields) -> ArrayType:
    return ArrayType(StructType([StructField(name, StringType(), True) for name, _ in fields]))


LAP_RECORDS_AS_TEXT = _text_schema(LAP_RECORD_FIELDS)
WEATHER_RECORDS_AS_TEXT = _text_schema(WEATHER_RECORD_FIELDS)


def page_problem(body="body") -> Column:
    """Why a page cannot be used (null if it can): not a JSON array, or an element that is not an object.

    The body is parsed as the only element of an array around it, so that text
    after the page's own array makes it unusable.
    """
    text = F.col(body) if isinstance(body, str) else body
    parts = lambda variant: F.try_variant_get(variant, "$", "array<variant>")
    around = parts(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    elements = F.when((F.size(around) == 1) & F.schema_of_variant(F.get(around, F.lit(0))).startswith("ARRAY"), parts(F.get(around, F.lit(0))))
    all_objects = F.forall(elements, lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)))
    return F.when(elements.isNull(), F.lit(NOT_ARRAY)).when(~all_objects, F.lit(NOT_OBJECTS))


def record_count(body="body") -> Column:
    """Number of elements in a page's JSON array (null for an unusable page)."""
    return F.size(F.from_json(F.col(body), "array<string>"))


def mark_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``problem`` (null when usable) and ``usable``."""
    return pages.withColumn("problem", page_problem()).withColumn("usable", F.col("problem").isNull())


def latest_usable(pages: DataFrame) -> DataFrame:
    """For each (session, feed, page number) the usable page fetched last (ties: larger page id).

    A page fetched again later replaces the earlier fetch.  The window runs
    over the fetches of one page, a handful of rows.
    """
    marked = pages if "usable" in pages.columns else mark_pages(pages)
    fetches = Window.partitionBy("SessionKey", "feed", "page_no").orderBy(
        F.desc("fetched_at"), F.desc("page_id")
    )
    return (
        marked.where(F.col("usable"))
        .withColumn("_rank", F.row_number().over(fetches))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def _typed(field: str, dtype) -> Column:
    raw = F.col(f"r.{field}")
    if isinstance(dtype, LongType):
        return parse_millis(raw).alias(field)
    if isinstance(dtype, IntegerType):
        return parse_millis(raw).try_cast("int").alias(field)
    if isinstance(dtype, DoubleType):
        return parse_double(raw).alias(field)
    if isinstance(dtype, BooleanType):
        return F.lower(F.trim(raw)).try_cast("boolean").alias(field)
    return raw.alias(field)


def explode_records(pages: DataFrame, fields, carry=("SessionKey",)) -> DataFrame:
    """One typed row per array element of the given (usable) pages, with ``carry`` columns of the page."""
    schema = _text_schema(fields)
    rows = pages.select(*carry, F.explode(F.from_json(F.col("body"), schema)).alias("r"))
    return rows.select(*carry, *[_typed(name, dtype) for name, dtype in fields])


def lap_records(pages: DataFrame, carry=("SessionKey",)) -> DataFrame:
    """Typed lap records of the latest usable lap-feed pages."""
    chosen = latest_usable(pages.where(F.col("feed") == F.lit(LAP_FEED)))
    return explode_records(chosen, LAP_RECORD_FIELDS, carry)


def weather_records(pages: DataFrame, carry=("SessionKey",)) -> DataFrame:
    """Typed weather readings of the latest usable weather-feed pages."""
    chosen = latest_usable(pages.where(F.col("feed") == F.lit(WEATHER_FEED)))
    return explode_records(chosen, WEATHER_RECORD_FIELDS, carry)


def page_marks(pages: DataFrame) -> DataFrame:
    """Every page without its body: what makes it unusable (``problem``), its ``records``, and whether it is ``counted``.

    The page counted is the usable one fetched last of its session, feed and
    page number (ties: larger page id).  Bodies are checked in this one pass;
    all further choices work on the marks.
    """
    marked = mark_pages(pages).select("page_id", "SessionKey", "feed", "page_no", "fetched_at", "problem", "usable", record_count().alias("records"))
    fetches = Window.partitionBy("SessionKey", "feed", "page_no", "usable").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    return marked.withColumn("counted", F.col("usable") & (F.row_number().over(fetches) == 1))


def counted_pages(pages: DataFrame, marks: DataFrame) -> DataFrame:
    """The pages that their :func:`page_marks` count; only the few others' ids are joined to the bodies."""
    return pages.join(marks.where(~F.col("counted")).select("page_id"), "page_id", "left_anti")


def page_counts(marks: DataFrame) -> DataFrame:
    """Per (session, feed): pages read, pages quarantined, and records in the pages that count, from :func:`page_marks`."""
    return marks.groupBy("SessionKey", "feed").agg(
        F.count(F.lit(1)).alias("pages_read"),
        F.count(F.when(~F.col("usable"), F.lit(1))).alias("pages_quarantined"),
        F.coalesce(F.sum(F.when(F.col("counted"), F.col("records"))), F.lit(0)).cast("long").alias("records_landed"),
    )


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Unusable pages with their id, session, feed, page number, fetch time and reason."""
    marked = pages if "usable" in pages.columns else mark_pages(pages)
    return marked.where(~F.col("usable")).select(
        "page_id", "SessionKey", "feed", "page_no", "fetched_at", F.col("problem").alias("reason")
    )
