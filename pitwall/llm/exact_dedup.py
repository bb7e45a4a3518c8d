"""Exact duplicates: documents whose texts are equal but for white space.

Documents are grouped by a 128-bit hash of their text, and the texts inside
each group are compared byte by byte, so that a collision of hashes never
joins different texts.  Copies are counted and compared where they lie before
anything is shuffled, and of every distinct text each task sends one copy.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.support import attach_groups, free_name, stored
from pitwall.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def compared_text(text) -> Column:
    """The part of a text that counts: all but ASCII white space; a null text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def content_hash(text, attempt: int) -> Column:
    """128-bit hash of a text, another one for each attempt."""
    half = lambda seed: F.xxhash64(F.lit(seed), text)
    return F.struct(half(2 * attempt).alias("a"), half(2 * attempt + 1).alias("b"))


def _groups(rows: DataFrame, attempt: int) -> DataFrame:
    """One row per distinct text: its ``hash``, the size of its group and the ``best`` row, which stays."""
    order = F.struct((-F.col("chars")).alias("shorter"), F.col("id").isNull().alias("last"), "id")
    return stored(
        rows.groupBy(content_hash(F.col("content"), attempt).alias("hash"), "content")
        .agg(F.count("*").alias("group_size"), F.min(order).alias("best"))
        .drop("content")
    )


def mark_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every document; columns of these names are replaced.

    Texts are equal if they are after all ASCII white space is deleted; null
    and empty texts equal each other.  Of equal texts the document stays whose
    text has most characters, white space included; ties go to the smallest
    id, null ids last.  Rows that repeat an id and its text count as copies but
    stay or go together, as nothing tells them apart.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    characters, content = F.length(F.coalesce(text_column, F.lit(""))), compared_text(F.col(text_column))
    rows = docs.select(F.col(id_column).alias("id"), characters.alias("chars"), content.alias("content"))
    for attempt in count():
        groups = _groups(rows, attempt)
        if groups.groupBy("hash").count().where("count > 1").isEmpty():
            break
    key, chars, best = (free_name(docs, name) for name in ("hash", "chars", "best"))
    hashed = docs.withColumns({key: content_hash(content, attempt), chars: characters})
    marked = attach_groups(hashed, groups.withColumnsRenamed({"hash": key, "best": best}), key, "group_size", id_column)
    stays = F.col(best)
    kept = F.col(id_column).eqNullSafe(stays["id"]) & (F.col(chars) == -stays["shorter"])
    return marked.select(*docs.columns, stays["id"].alias("keep_id"), "group_size", kept.alias("kept"))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one document of every text, chosen as by :func:`mark_exact_duplicates`, with its columns."""
    key = free_name(docs, "row")
    whole = F.struct(*docs.columns).alias(key)
    return mark_exact_duplicates(docs.select(whole, id_column, text_column), id_column, text_column).where("kept").select(f"{key}.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` with the document that stays for its text, and a digest of the text compared."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_exact_duplicates(docs.withColumn("text_sha256", F.sha2(compared_text(F.col("text")), 256)))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


DOCUMENT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, length(coalesce(text, '')) AS chars,
                  regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS content FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS kept,
       sha256(content) AS text_sha256
FROM d
"""
"""Documents grouped by their text without white space, with the longest and then lowest id of each group."""
