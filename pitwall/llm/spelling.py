"""Spelling variants: groups rare words with the frequent word that they differ from by one letter.

Words one edit apart agree in one half, read from their start or their end.
An index of the vocabulary is searched both ways: the agreeing half of a word
is matched letter by letter, and the rest with one letter inserted, deleted
or replaced.  The index is a Burrows-Wheeler transform of the words with a
delimiter between them, and each match is a range of ranks in their sorted
suffixes.  As each search starts at a word's border and moves one way only,
words are indexed once as they are and once reversed.

Only words that end alike can meet, so the vocabulary is spread over tasks by
its words' last letters.  Many words with one ending are split into parts of
bounded size, and every part is searched for the words of every other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.support import attach_groups, stored, text_blocks

_LETTERS = bytes(range(ord("A"), ord("Z") + 1)) + bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0xC0, 0x100))
_LOWERED = bytes(x if x in _LETTERS else ord(" ") for x in range(256)).lower()
"""Latin-1 letters with A-Z in lower case, and a space for all else."""

MIN_LETTERS = 5
MIN_COUNT = 3
DOMINANCE = 2
"""A word is a variant of a near word that occurs at least this many times as often."""

INDEXED_WORDS = 25_000
"""About how many words one index holds, few enough for a processor's cache."""
SEARCHED_AT_ONCE = 20_000

CHARACTERS_AT_ONCE = 1_000_000
"""Text whose words a task counts at once; more would only take more memory."""


def letter_runs(text: str) -> list[bytes]:
    """The words of a text in UTF-8: maximal runs of letters up to U+00FF, A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LOWERED).decode("latin-1").encode().split()


class WordIndex:
    """Index of some words for some queries (distinct strings without NUL, at least one word, none empty)."""

    def __init__(self, words: list[str], queries: list[str]):
        texts = "\0".join([*words, *queries, ""]).encode("utf-32-le", "replace")
        letters, codes = np.unique(np.frombuffer(texts, "<u4"), return_inverse=True)
        ends = np.flatnonzero(codes == 0)
        self.letters, self.words = len(letters), len(words)
        self.queries, self.starts = codes, ends[self.words - 1 : -1] + 1
        self.lengths = ends[self.words :] - self.starts
        ends = ends[: self.words]
        text = codes[: ends[-1] + 1]
        order = self._sorted_suffixes(text, ends)
        self.letter = text[order - 1]
        self.size = len(text)
        rows = np.argsort(self.letter, kind="stable")
        self.before = self.letter[rows] * self.size + rows
        self.longer = np.empty(self.size, np.int64)
        self.longer[rows] = np.arange(self.size)
        self.word = np.searchsorted(ends, order)

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Starts of all suffixes in order, each read up to its word's delimiter; equal ones stay in text order.

        The ranks of ever longer stretches come from those of their two halves.
        """
        at = np.arange(len(text))
        left = ends[np.searchsorted(ends, at)] - at
        rank, reach = text, 1
        while reach <= left.max():
            key = rank * (rank.max() + 1)
            longer = np.flatnonzero(left >= reach)
            key[longer] += rank[longer + reach]
            rank = np.unique(key, return_inverse=True)[1]
            reach *= 2
        return np.argsort(rank, kind="stable")

    def _extend(self, letter, low, high):
        """Range of the suffixes that put ``letter`` before those from rank ``low`` to below ``high``.

        Where the range is a single suffix, its letter and the rank of the
        longer suffix are known; other ranges need two searches.
        """
        one = high - low == 1
        first = self.longer[low]
        last = first + (self.letter[low] == letter)
        many = np.flatnonzero(~one)
        base = letter[many] * self.size
        first[many] = np.searchsorted(self.before, base + low[many])
        last[many] = np.searchsorted(self.before, base + high[many])
        return first, last

    def _letters_before(self, low, high):
        """Yield numbers of ranges, letters that stand before a suffix in them, and the longer suffixes' ranges.

        Every such pair comes once.  Short ranges are read suffix by suffix;
        for long ones every letter is tried, so that the work does not grow
        with their length.
        """
        sizes = high - low
        short = np.flatnonzero(sizes < self.letters)
        sizes = sizes[short]
        rows = np.arange(sizes.sum()) + np.repeat(low[short] - np.cumsum(sizes) + sizes, sizes)
        pairs = np.repeat(short, sizes) * self.letters + self.letter[rows]
        pairs, at, counts = np.unique(pairs, return_index=True, return_counts=True)
        which, letter = np.divmod(pairs, self.letters)
        inside = letter > 0
        first = self.longer[rows[at[inside]]]
        yield which[inside], letter[inside], first, first + counts[inside]
        long = np.flatnonzero(high - low >= self.letters)
        ranges, same = np.unique(low[long] * (self.size + 1) + high[long], return_inverse=True)  # words that end alike share them
        low, high = np.divmod(ranges, self.size + 1)
        for letter in range(1, self.letters):
            first, last = self._extend(np.full(len(ranges), letter), low, high)
            some = np.flatnonzero((last > first)[same])
            yield long[some], letter, first[same[some]], last[same[some]]

    def near(self, queries: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word), by number, that are one letter apart and agree in the query's last ``exact`` letters.

        A state is a query with the number of letters ``left`` to match, the
        range of suffixes found so far, and whether its one change is made.
        """
        q, left = np.arange(len(queries)), self.lengths[queries]
        low, high = np.zeros(len(q), np.int64), np.full(len(q), self.words)
        changed = np.zeros(len(q), bool)
        found = []
        while len(q):
            whole = changed & (left == 0)
            first, last = self._extend(np.zeros(whole.sum(), np.int64), low[whole], high[whole])
            hit = last > first
            found.append(q[whole][hit] * self.words + self.word[self.before[first[hit]]])
            q, left, low, high, changed = (x[~whole] for x in (q, left, low, high, changed))
            more = left > 0
            letter = np.where(more, self.queries[self.starts[queries[q]] + left - 1], 0)
            steps = [(q[more], left[more] - 1, *self._extend(letter[more], low[more], high[more]), changed[more])]

            def change(which, left, low, high):
                steps.append((which, left, low, high, np.ones(len(which), bool)))

            free = ~changed & (self.lengths[queries[q]] - left >= exact[q])
            drop = free & more
            change(q[drop], left[drop] - 1, low[drop], high[drop])
            q, left, low, high, letter = (x[free] for x in (q, left, low, high, letter))
            for at, other, a, b in self._letters_before(low, high):
                change(q[at], left[at], a, b)
                other_letter = (left[at] > 0) & (letter[at] != other)
                change(q[at][other_letter], left[at][other_letter] - 1, a[other_letter], b[other_letter])
            q, left, low, high, changed = map(np.concatenate, zip(*steps))
            alive = high > low
            q, left, low, high, changed = (x[alive] for x in (q, left, low, high, changed))
        number, word = np.divmod(np.unique(np.concatenate([[], *found]).astype(np.int64)), self.words)
        return queries[number], word


def word_counts(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every ``word`` of enough letters with its occurrences ``n``, if these are enough; A-Z count as lower case."""

    def count(batches):
        for batch in batches:
            for block in text_blocks(batch[0].drop_null().to_pylist(), CHARACTERS_AT_ONCE):
                words = pa.array(letter_runs(" ".join(block)), pa.binary()).value_counts()
                yield pa.record_batch([words.field("values").cast(pa.string()), words.field("counts")], ["word", "n"])

    counts = docs.select(text_column).mapInArrow(count, "word string, n long").where(F.length("word") >= min_letters)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _search_places(words: DataFrame, min_letters: int) -> DataFrame:
    """Rows ``text``, ``n`` and ``exact`` by ``place``: a task's words to index (``indexed``) and to search for (``wanted``).

    ``text`` is a word or, if ``backwards``, its reverse.  Words are near by
    their last ``exact`` letters only if they agree in the last letters that
    even the shortest word must have in common.
    """
    half = F.floor(F.length("word") / 2).cast("int")
    short = min_letters // 2
    way = lambda backwards, text, exact, common: F.struct(
        F.lit(backwards).alias("backwards"), text.alias("text"), exact.alias("exact"), F.substring(text, -max(common, 1), common).alias("ending")
    )
    ways = F.array(way(False, F.col("word"), F.length("word") - half, min_letters - short), way(True, F.reverse("word"), half, short))
    rows = words.select("n", F.inline(ways)).withColumn("group", F.struct("backwards", "ending"))
    sizes = rows.groupBy("group").agg(F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / INDEXED_WORDS).cast("int")
    split = attach_groups(rows, sizes, "group", "size", "text").withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("text"), "parts"))
    own = F.col("own").cast("long")
    pair = lambda index, query, indexed, wanted: F.struct(
        index.alias("index_part"), query.alias("query_part"), F.lit(indexed).alias("indexed"), F.lit(wanted).alias("wanted")
    )
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1), lambda p: p != own)
    pairs = F.concat(F.array(F.array(pair(own, own, True, True))), F.transform(others, lambda p: F.array(pair(own, p, True, False), pair(p, own, False, True))))
    places = max(1, round(2 * words.count() / INDEXED_WORDS))
    return split.select("backwards", "text", "n", "exact", "ending", F.inline(F.flatten(pairs))).select(
        "backwards", "text", "n", "exact", "indexed", "wanted",
        F.pmod(F.xxhash64("ending", "index_part", "query_part"), F.lit(places)).alias("place"),
    )


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """All pairs of ``words`` (distinct, with ``n``) one letter apart, in both orders: ``word``, ``near`` and its ``near_n``."""

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        indexed, wanted = frame[frame["indexed"]], frame[frame["wanted"]]
        found = [pd.DataFrame({"backwards": [], "word": [], "near": [], "near_n": []})]
        if len(indexed) and len(wanted):
            index = WordIndex(indexed["text"].tolist(), wanted["text"].tolist())
            exact = wanted["exact"].to_numpy()
            for start in range(0, len(wanted), SEARCHED_AT_ONCE):
                queries = np.arange(start, min(start + SEARCHED_AT_ONCE, len(wanted)))
                query, word = index.near(queries, exact[queries])
                near = indexed.iloc[word]
                found.append(
                    pd.DataFrame({"backwards": near["backwards"].array, "word": wanted["text"].array[query], "near": near["text"].array, "near_n": near["n"].array})
                )
        return pd.concat(found[1:] or found)

    pairs = _search_places(words, min_letters).groupBy("backwards", "place").applyInPandas(search, "backwards boolean, word string, near string, near_n long")
    forward = lambda c: F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)).alias(c)
    return pairs.select(forward("word"), forward("near"), "near_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to its last form, ``root``; every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left"))
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, dominance: int = DOMINANCE
) -> DataFrame:
    """Every frequent enough word of the texts with the more frequent word that it is a variant of.

    Words are runs of letters up to U+00FF, A-Z in lower case, with at least
    ``min_letters`` letters and ``min_count`` occurrences ``n``.  Words are near
    if one letter inserted, deleted or replaced makes them equal.  ``form`` is the
    near word with most occurrences (ties: first in code-point order) if it has
    ``dominance`` times the word's own, else null; ``root`` is where following
    forms ends, or the word itself.  ``n_near`` counts near words, ``form_n`` the
    form's occurrences.  Null and empty texts have no words; repeated rows
    count each time.
    """
    words = stored(word_counts(docs, text_column, min_letters, min_count))
    best = near_words(words, min_letters).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    dominant = -F.col("best.n") >= dominance * F.col("n")
    forms = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(dominant, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(dominant, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = _roots(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
