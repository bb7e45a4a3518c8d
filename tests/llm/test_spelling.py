"""Near words and their forms against direct comparison of all pairs.  The words are made up from a few letters."""

import random
from collections import Counter

import pytest

from pitwall.llm import spelling


def _one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts, dominance=2):
    near = {w: [v for v in counts if _one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= dominance * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows)


def _words(seed, n, letters="abcé", shortest=5, longest=9):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(shortest, longest))) for _ in range(n)]


@pytest.mark.parametrize("indexed_words,large_groups", [(100_000, 1000), (40, 3)])
def test_forms_match_direct_comparison(spark, monkeypatch, indexed_words, large_groups):
    monkeypatch.setattr(spelling, "INDEXED_WORDS", indexed_words)
    monkeypatch.setattr("pitwall.llm.support.LARGE_GROUPS", large_groups)
    words = _words(1, 500) + ["straße"] * 9 + ["strasse", "strase", "STRAßE"] + ["x" * 3000, "x" * 2999] * 2
    rng = random.Random(2)
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(20)] + [None, "", "1, 2.", "ab-cd " * 9]
    counts = Counter(w.lower() for t in texts for w in (t or "").replace("-", " ").split() if len(w) >= 5)
    frequent = {w: n for w, n in counts.items() if n >= 3}
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = spelling.spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(tuple(r) for r in got.collect()) == _expected(frequent)


@pytest.mark.parametrize("shortest", [1, 2, 3])
def test_short_words(spark, shortest):
    counts = {w: 3 for w in _words(3, 150, "ab", shortest, 6)}
    pairs = spelling.near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), min_letters=shortest)
    assert sorted((r.word, r.near) for r in pairs.collect()) == sorted((a, b) for a in counts for b in counts if _one_apart(a, b))


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0


def test_words_count_across_the_texts_counted_at_once(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CHARACTERS_AT_ONCE", 20)
    docs = spark.createDataFrame([("Paddock paddock grandstand",), (None,), ("paddock",), ("grandstand GRANDSTAND",)], "text string").coalesce(1)
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == {"paddock": 3, "grandstand": 3}
