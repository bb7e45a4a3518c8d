"""Collocations against direct counting of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from pitwall.llm import collocations


def _expected(rows, min_count, max_words, top, percent=50):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, max_words + 1):
                counts.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= min_count}
    covered = {
        (p[0], *p[i:j])
        for p, n in frequent.items()
        for i in range(1, len(p))
        for j in range(i + 2, len(p) + 1)
        if j - i < len(p) - 1 and 100 * n >= percent * counts[(p[0], *p[i:j])]
    }
    ranked = defaultdict(list)
    for p, a in frequent.items():
        if p not in covered:
            cuts = [(1_000_000 * a * a // (counts[p[:k]] * counts[(p[0], *p[k:])]), k, counts[p[:k]], counts[(p[0], *p[k:])]) for k in range(2, len(p))]
            score, _, l, r = min(cuts)
            ranked[p[0]].append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return [
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, found in sorted(ranked.items())
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    ]


def _texts(seed, n):
    rng = random.Random(seed)
    words = ["a", "B", "b", "é", "É", "new", "York", "city", "of", "the", "x\x1fy", " ", "日本"]
    joins = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "\x0b", "!"]
    make = lambda: "".join(rng.choice(words) + rng.choice(joins) for _ in range(rng.randrange(80)))
    return [(rng.choice(["en", "de", None]), make()) for _ in range(n)] + [("en", None), ("en", ""), (None, " . "), ("en", "new york " * 3000)]


@pytest.mark.parametrize("max_words,top", [(2, 2000), (3, 2000), (3, 7), (5, 2000)])
def test_matches_direct_counting(spark, max_words, top):
    rows = _texts(max_words, 60)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    got = collocations.collocations(docs, min_count=4, max_words=max_words, top=top).orderBy("lang", "rank")
    assert [tuple(r) for r in got.collect()] == _expected(rows, 4, max_words, top)


def test_full_bitmap_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BITMAP_BITS", 8)
    rows = _texts(9, 30)
    got = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=3).orderBy("lang", "rank")
    assert [tuple(r) for r in got.collect()] == _expected(rows, 3, 3, 2000)


def test_scores_are_exact_for_large_counts(spark):
    big = 9_007_199_254_740_993
    rows = [("en", "a", 1, big + 2), ("en", "b", 1, big + 4), ("en", "a b", 2, big)]
    got = collocations.scored_phrases(spark.createDataFrame(rows, "lang string, phrase string, words int, f long")).first()
    assert got.score == 1_000_000 * big * big // ((big + 2) * (big + 4))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, text string, phrase int, words int")
    assert collocations.collocations(docs).count() == 0


def test_matches_direct_counting_of_documents(spark, sf_small, sf_odd):
    for folder in (sf_small, sf_odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text")
        got = collocations.document_collocations(spark, folder).orderBy("lang", "rank")
        assert [tuple(r) for r in got.collect()] == _expected([tuple(r) for r in docs.collect()], 10, 3, 2000)
