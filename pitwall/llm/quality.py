"""Document quality by weak supervision.

Simple rules look at one property of a text each and vote *good*, *bad* or
abstain.  No rule is trusted by itself: expectation-maximisation estimates,
from how the rules agree over the whole corpus, how often each of them votes
so on good and on bad documents, and every document gets the probability that
it is good given all its votes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.support import WORD_PATTERN, free_name, let, stored
from pitwall.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
PLAIN_WORD = (
    r"(?<![^\x20\x09-\x0D])\p{L}[\p{Ll}\p{Lo}\p{Lm}\p{M}\x{200C}\x{200D}]*+"
    r"[.,;:?\x{060C}\x{061B}\x{061F}\x{06D4}\x{0964}\x{0965}\x{1362}-\x{1365}]?(?![^\x20\x09-\x0D])"
)
"""A word as prose has it: letters, none of them capital after the first, and at most one mark at its end.

Letters of scripts without case, combining marks and the joiners inside
Persian or Indic words count, as do Arabic, Indic and Ethiopic commas and stops.
"""

_SPACELESS = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\x{30FC}&&[\p{L}]]"
SPACELESS_WORD = rf"((?:{_SPACELESS}\p{{M}}*){{2}})"
SPACELESS_MARKS = r"[\x{3001}\x{3002}\x{FF01}\x{FF0C}\x{FF1A}\x{FF1B}\x{FF1F}\x{300C}-\x{300F}\x{104A}\x{104B}\x{17D4}]"
"""Two letters of a script that is written without spaces, about as long as a word, and such scripts' marks."""

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_PROBABILITY = 0.5
MADE_UP_VOTES = 0.1
"""Votes of each kind that every estimate starts from, so that no probability is 0 or 1."""
TOLERANCE = 1e-3
"""Fitting ends when no estimated probability moves by more than this."""


def _repeat_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in ``words`` (windows compare by 64-bit hash)."""
    window = lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
    ordered = F.sort_array(F.slice(F.transform(words, window), 1, F.greatest(F.size(words) - 2, F.lit(0))))

    def starts(s: Column) -> Column:
        same = lambda x, j: x["h"].eqNullSafe(F.get(s, j)["h"])
        repeated = F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1))
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    covered = lambda p: F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3))))
    return F.aggregate(let(let(ordered, starts), covered), F.lit(0).cast("long"), lambda a, x: a + x)


def text_measures(text: Column) -> Column:
    """Struct of counts over a whole text; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier line), ``n_repeat_words`` (words in three-word windows found at
    least twice), ``n_capitals`` (A-Z), ``n_shouts`` (exclamation marks),
    ``n_distinct_words`` and ``n_plain_words`` (words as prose has them).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})"), F.lit(1))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    number = lambda c: c.cast("long")
    by_word = let(
        words,
        lambda w: F.struct(
            number(F.size(w)).alias("n_words"),
            number(F.length(F.array_join(w, ""))).alias("word_chars"),
            _repeat_words(w).alias("n_repeat_words"),
            number(F.size(F.array_distinct(w))).alias("n_distinct_words"),
        ),
    )
    by_line = let(
        lines,
        lambda x: F.struct(
            number(F.size(x)).alias("n_lines"), number(F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")
        ),
    )
    found = lambda pattern: number(F.regexp_count(text, F.lit(pattern)))
    return F.struct(
        by_word.alias("words"),
        by_line.alias("lines"),
        found(SYMBOLS).alias("n_symbols"),
        found("[A-Z]").alias("n_capitals"),
        found("!").alias("n_shouts"),
        found(PLAIN_WORD).alias("n_plain_words"),
    )


MEASURES = {
    "n_words": "words.n_words",
    "word_chars": "words.word_chars",
    "n_symbols": "n_symbols",
    "n_dup_lines": "lines.n_dup_lines",
    "n_repeat_words": "words.n_repeat_words",
    "n_lines": "lines.n_lines",
    "n_capitals": "n_capitals",
    "n_shouts": "n_shouts",
    "n_distinct_words": "words.n_distinct_words",
    "n_plain_words": "n_plain_words",
}


def quality_votes(m) -> dict[str, Column]:
    """The rules' votes from measures ``m(name)``: 1 good, -1 bad, 0 abstain.

    Most rules know one kind of junk and abstain without it; only the rule on
    plain words also votes good.
    """
    per_word = lambda name: F.try_divide(m(name), m("n_words"))
    junk = lambda share, bound: F.when(share > bound, -1).otherwise(0)
    plain = per_word("n_plain_words")
    return {
        "plain_words": F.when(plain > 0.8, 1).when(plain < 0.6, -1).otherwise(0),
        "symbols": junk(per_word("n_symbols"), 0.15),
        "capitals": junk(F.try_divide(m("n_capitals"), m("word_chars")), 0.4),
        "shouts": junk(per_word("n_shouts"), 0.2),
        "repeats": junk(per_word("n_repeat_words"), 0.35),
        "variety": junk(-per_word("n_distinct_words"), -0.05),
        "lines": junk(F.try_divide(m("n_dup_lines"), m("n_lines")), 0.4),
    }


def fit_votes(votes: DataFrame, rules: list[str]) -> Column:
    """Fit the vote model on ``votes`` and return the probability of *good* as a column over ``rules``.

    Spark counts equal vote patterns, at most ``3 ** len(rules)`` rows
    whatever the size of the corpus, and the rounds of the fit run on these
    counts.  Starting from the belief that one bad vote makes a document bad,
    each round scores the patterns and estimates anew how often each rule
    votes each way on good and on bad documents.  An empty table gives even
    odds.
    """
    patterns = [(row[:-1], row[-1]) for row in votes.groupBy(*rules).count().collect()]
    good = [0.05 if min(pattern) < 0 else 0.95 for pattern, _ in patterns]
    before = None
    while True:
        totals = [MADE_UP_VOTES + sum(n * x for (_, n), x in zip(patterns, of)) for of in (good, [1 - g for g in good])]
        weights, now = [], [totals[0] / sum(totals)]
        for k in range(len(rules)):
            weights.append({})
            for vote in (-1, 0, 1):
                cast = [(n, g) for (pattern, n), g in zip(patterns, good) if pattern[k] == vote]
                on_good = (MADE_UP_VOTES + sum(n * g for n, g in cast)) / (totals[0] + 2 * MADE_UP_VOTES)
                on_bad = (MADE_UP_VOTES + sum(n * (1 - g) for n, g in cast)) / (totals[1] + 2 * MADE_UP_VOTES)
                weights[k][vote] = math.log(on_good / on_bad)
                now += [on_good, on_bad]
        prior = math.log(totals[0] / totals[1])
        odds = [prior + sum(w[v] for w, v in zip(weights, pattern)) for pattern, _ in patterns]
        good = [1 / (1 + math.exp(-max(-500.0, x))) for x in odds]
        if before and max(abs(a - b) for a, b in zip(now, before)) < TOLERANCE:
            break
        before = now
    total = F.lit(prior)
    for r, w in zip(rules, weights):
        total = total + F.when(F.col(r) < 0, w[-1]).when(F.col(r) > 0, w[1]).otherwise(w[0])
    return 1 / (1 + F.exp(-total))


def with_word_spaces(text) -> Column:
    """``text`` with spaces where scripts without them have words, roughly; other scripts do not change."""
    spaced = F.regexp_replace(F.regexp_replace(text, SPACELESS_MARKS, " "), SPACELESS_WORD, "$1 ")
    return F.when(text.rlike(r"[\x{0E00}-\x{10FFFF}]"), spaced).otherwise(text)  # all such scripts lie there


def judge_quality(docs: DataFrame, text_column: str = "text", carry: list[str] | None = None, min_words: int = MIN_WORDS) -> DataFrame:
    """Measure and judge every document.

    Returns the ``carry`` columns (default: all), then the measures of
    :data:`MEASURES`, ``base_failed`` (fewer than ``min_words`` words, or more than half
    of them in repeated three-word windows), ``quality`` (probability of a
    good document) and ``kept``: not ``base_failed`` and ``quality`` at least
    one half.  The vote model is fitted on all documents that pass the base
    checks.  One row per input row; a null text has no words and so fails.
    New columns whose names are taken get a trailing underscore.
    """
    carry = docs.columns if carry is None else carry
    base = docs.select(*carry)
    name = {n: free_name(base, n) for n in (*MEASURES, "base_failed", "quality", "kept")}
    held = free_name(base, "measures")
    measured = docs.select(*carry, text_measures(F.col(text_column)).alias(held))
    measured = measured.select(*carry, *[F.col(f"{held}.{path}").alias(name[n]) for n, path in MEASURES.items()])
    measure = lambda n: F.col(name[n])
    votes = quality_votes(measure)
    voted = stored(measured.withColumns({free_name(measured, f"vote_{r}"): v.cast("int") for r, v in votes.items()}))
    rules = voted.columns[len(measured.columns) :]
    failed = (measure("n_words") < min_words) | (100 * measure("n_repeat_words") > MAX_REPEAT_PERCENT * measure("n_words"))
    good = fit_votes(voted.where(~failed), rules)
    return voted.select(
        *measured.columns, failed.alias(name["base_failed"]), good.alias(name["quality"]), (~failed & (good >= KEEP_PROBABILITY)).alias(name["kept"]), *rules
    )


def drop_low_quality(docs: DataFrame, text_column: str = "text", min_words: int = 1) -> DataFrame:
    """Documents that :func:`judge_quality` keeps, with their columns unchanged.

    Short documents are judged like all others and only those without words
    go for their length.  Text in scripts that are written without spaces is
    measured as if it had some.
    """
    spaced = free_name(docs, "spaced")
    judged = judge_quality(docs.withColumn(spaced, with_word_spaces(F.col(text_column))), spaced, docs.columns, min_words)
    return judged.where(judged[judged.columns[len(docs.columns) + len(MEASURES) + 2]]).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, quality and verdict of every document in the ``documents`` table."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
