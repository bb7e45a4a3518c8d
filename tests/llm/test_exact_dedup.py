"""Exact duplicates against direct grouping, also where hashes collide."""

import re

import pytest
from pyspark.sql import functions as F

from pitwall.llm import exact_dedup

ROWS = [
    (5, "a b\tc"), (3, "abc"), (9, "a  b c "), (4, "a b c\n\x0b"), (1, "ABC"), (7, None), (6, ""), (8, " \r\n"),
    (2, "a bc"), (10, "é è"), (11, "éè"), (12, "x" * 50_000), (13, " " + "x" * 50_000), (14, "x" * 49_999), (15, "abc"), (15, "abc"),
]


def _expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), i is None, i))
    best = {content: min(group, key=lambda g: g[:2] + (g[2] or 0,)) for content, group in groups.items()}
    out = []
    for i, text in rows:
        content = re.sub(r"[ \t-\r]", "", text or "")
        length, _, keep = best[content]
        out.append((i, keep, len(groups[content]), i == keep and -len(text or "") == length))
    return sorted(out, key=repr)


def _marks(docs):
    return sorted((tuple(r) for r in exact_dedup.mark_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect()), key=repr)


def test_marks_match_direct_grouping(spark):
    rows = ROWS + [(None, "a b c  "), (None, "only null id")]
    assert _marks(spark.createDataFrame(rows, "doc_id long, text string")) == _expected(rows)


def test_colliding_hashes_do_not_join_different_texts(spark, monkeypatch):
    good = exact_dedup.content_hash
    same = lambda text, attempt: good(F.substring(text, 1, 1), 0) if attempt == 0 else good(text, attempt)
    monkeypatch.setattr(exact_dedup, "content_hash", same)
    assert _marks(spark.createDataFrame(ROWS, "doc_id long, text string")) == _expected(ROWS)


@pytest.mark.parametrize("large_groups", [1, 1_000_000])
def test_large_and_small_groups_are_found_alike(spark, monkeypatch, large_groups):
    monkeypatch.setattr("pitwall.llm.support.LARGE_GROUPS", large_groups)
    assert _marks(spark.createDataFrame(ROWS, "doc_id long, text string")) == _expected(ROWS)


def test_one_document_stays_with_its_columns(spark):
    rows = [(1, "a", 5, "h"), (2, "a ", 6, None), (3, "b", None, "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_size int, hash string")
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == rows[1:]
    assert exact_dedup.mark_exact_duplicates(docs).columns == ["doc_id", "text", "hash", "keep_id", "group_size", "kept"]
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_matches_sql(spark, sf_small, sf_odd):
    from tests.conftest import assert_same_rows
    import duckdb

    for folder in (sf_small, sf_odd):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        assert_same_rows(exact_dedup.document_copies(spark, folder).toPandas(), con.execute(exact_dedup.DOCUMENT_COPIES_SQL).fetch_df())
