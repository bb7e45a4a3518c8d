"""Collocations: phrases whose words stand together more often than their parts suggest.

Occurrences are mined as relations, length by length.  The words of every
document are stored in the order of their positions, with a gap between
pieces.  Occurrences of phrases of one length that lie at adjacent positions
merge into occurrences of the next length; these are counted by group, and
only occurrences of frequent groups are extended further.

Tasks learn which groups are frequent from a bitmap of fixed size over the
groups' hashes.  It lets every frequent group through and a few others.  Only
what is left after the last length is counted by its text, so counts are exact
however full the bitmaps are, and the many rare phrases travel as hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.support import shuffles_deleted, stored, text_blocks
from pitwall.sources.tables import read_table

MIN_COUNT = 10
MAX_WORDS = 3
COVERED_PERCENT = 50
"""A phrase is dropped if a longer one around it makes up this share of its occurrences."""
TOP = 2000

GAP = b"\xff"
"""Stands between pieces in the stored words; no UTF-8 text holds this byte."""
_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", GAP * 10)

BITMAP_BITS = 2**27
"""Size of the bitmap of frequent groups (16 MB)."""

RANK_PARTS = 64

CHARACTERS_AT_ONCE = 4_000_000
"""Texts whose phrases are counted together before the counts leave the task."""
ROWS_AT_ONCE = 100_000


def spaced_words(text: str) -> bytes:
    """The words of a text by position, A-Z in lower case, separated by spaces and tabs, with :data:`GAP` after every piece."""
    return text.encode("utf-8", "replace").lower().translate(_BREAKS).replace(GAP, b" " + GAP + b" ") + b" " + GAP


def word_occurrences(docs: DataFrame, text_column: str, lang_column: str) -> DataFrame:
    """Per document its ``lang`` (null: ``und``) and its ``words`` in the form of :func:`spaced_words`, stored."""
    schema = pa.schema([("lang", pa.string()), ("words", pa.binary())])

    def split(batches):
        for batch in batches:
            langs, texts = batch.columns
            yield pa.record_batch([langs, pa.array(map(spaced_words, texts.to_pylist()), pa.binary())], schema=schema)

    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return stored(texts.mapInArrow(split, "lang string, words binary"))


def bitmap_bit(code: Column) -> Column:
    """The bit that stands for a phrase's hash in the bitmaps."""
    return code.bitwiseAND(F.lit(BITMAP_BITS - 1)).cast("int")


def bitmap_of(bits: DataFrame) -> np.ndarray:
    """Bitmap with the bits of column ``bit``; at most :data:`BITMAP_BITS` bits reach the Spark driver."""
    octets = bits.groupBy(F.shiftright("bit", 3).alias("at"))
    with shuffles_deleted(bits.sparkSession):
        table = octets.agg(F.expr("bit_or(shiftleft(1, bit & 7))").alias("bits")).toArrow()
    bitmap = np.zeros(max(1, BITMAP_BITS // 8), np.uint8)
    bitmap[table["at"].to_numpy()] = table["bits"].to_numpy()
    return bitmap


class Occurrences:
    """Phrases of one length at the positions of some documents.

    ``group`` holds each position's phrase number or -1.  A phrase is known by
    its words' numbers, one row of ``words`` for each place in it, and by a
    hash, its ``code``.
    """

    def __init__(self, texts: list[bytes]):
        """Start with single words, from documents in the form of :func:`spaced_words`."""
        coded = pa.array(b" ".join(texts).split(), pa.binary()).dictionary_encode()
        self.vocabulary = coded.dictionary
        digest = xxhash.xxh64_intdigest
        self.code = np.fromiter((digest(word, 42) for word in self.vocabulary.to_pylist()), np.uint64, len(self.vocabulary))
        self.last_code, self.words = self.code, [np.arange(len(self.vocabulary))]
        self.group = coded.indices.to_numpy().astype(np.int64)
        self.group[self.group == pc.index(self.vocabulary, pa.scalar(GAP, pa.binary())).as_py()] = -1

    def keep_frequent(self, bitmap: np.ndarray) -> None:
        """Drop the occurrences of phrases that the bitmap does not hold."""
        bit = self.code & np.uint64(len(bitmap) * 8 - 1)
        frequent = bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
        at = np.flatnonzero(self.group >= 0)
        self.group[at[~frequent[self.group[at]]]] = -1

    def extend(self) -> None:
        """Join phrases at adjacent positions, which overlap in all but their first and last words, to phrases one word longer."""
        first, second = self.group[:-1], self.group[1:]
        both = np.flatnonzero((first >= 0) & (second >= 0))
        size = max(1, len(self.code))
        pairs, number = np.unique(first[both] * size + second[both], return_inverse=True)
        a, b = np.divmod(pairs, size)
        self.words = [place[a] for place in self.words] + [self.words[-1][b]]
        self.last_code = self.last_code[b]
        mixed = (self.code[a] ^ self.last_code >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + self.last_code
        self.code = mixed ^ mixed >> np.uint64(32)
        self.group = np.full(len(self.group), -1)
        self.group[both] = number

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the phrases that occur, and how often they do."""
        n = np.bincount(self.group[self.group >= 0], minlength=len(self.code))
        seen = np.flatnonzero(n)
        return seen, n[seen]

    def texts(self, which: np.ndarray) -> pa.Array:
        """The phrases with these numbers, words joined by spaces."""
        words = [self.vocabulary.take(pa.array(place[which])) for place in self.words]
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.binary()))


def _count_occurrences(words: DataFrame, bitmaps: list, rows, schema: str) -> DataFrame:
    """Run ``rows(lang, occurrences, length)`` for the phrases of every length in blocks of documents.

    Lengths go up to one more than there are ``bitmaps`` (broadcast), which
    tell the frequent phrases of each shorter length.
    """

    def count(batches):
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["words"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                for block in text_blocks(texts, CHARACTERS_AT_ONCE):
                    found = Occurrences(block)
                    for length, bitmap in enumerate([*bitmaps, None], 1):
                        if bitmap is not None:
                            found.keep_frequent(bitmap.value)
                        yield from rows(lang, found, length)
                        if bitmap is not None:
                            found.extend()

    return words.mapInArrow(count, schema)


def phrase_counts(words: DataFrame, bitmaps: list, shortest: int) -> DataFrame:
    """Occurrences ``n`` of every ``phrase`` per ``lang``, with its number of ``words``, from ``shortest`` words up."""

    def rows(lang, found, length):
        if length >= shortest:
            seen, n = found.counts()
            for start in range(0, len(seen), ROWS_AT_ONCE):
                part = slice(start, start + ROWS_AT_ONCE)
                size = len(seen[part])
                columns = [pa.repeat(lang, size), found.texts(seen[part]), pa.repeat(pa.scalar(length, pa.int32()), size), pa.array(n[part])]
                yield pa.record_batch(columns, ["lang", "phrase", "words", "n"])

    counts = _count_occurrences(words, bitmaps, rows, "lang string, phrase binary, words int, n long")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def bit_counts(words: DataFrame, bitmaps: list) -> DataFrame:
    """Occurrences ``n`` of phrases with one word more than there are ``bitmaps``, by their ``bit`` in the next bitmap.

    Phrases that share a bit count together, so a frequent phrase never falls short.
    """
    last = np.uint64(BITMAP_BITS - 1)

    def rows(lang, found, length):
        if length > len(bitmaps):
            seen, n = found.counts()
            bit = (found.code[seen] & last).astype(np.int32)
            for start in range(0, len(seen), ROWS_AT_ONCE):
                yield pa.record_batch([pa.array(bit[start : start + ROWS_AT_ONCE]), pa.array(n[start : start + ROWS_AT_ONCE])], ["bit", "n"])

    return _count_occurrences(words, bitmaps, rows, "bit int, n long").groupBy("bit").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, text_column: str, lang_column: str, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words with at least ``min_count`` occurrences, and all word occurrences per language.

    The first table has ``lang``, ``phrase``, its number of ``words`` and its
    occurrences ``f``; the second ``lang`` and ``total``.
    """
    context = docs.sparkSession.sparkContext
    words = word_occurrences(docs, text_column, lang_column)
    single = stored(phrase_counts(words, [], 1))
    totals = single.groupBy("lang").agg(F.sum("n").alias("total"))
    often = F.col("n") >= min_count
    bitmaps = [context.broadcast(bitmap_of(single.where(often).select(bitmap_bit(F.xxhash64("phrase")).alias("bit"))))]
    for _ in range(2, max_words):
        bitmaps.append(context.broadcast(bitmap_of(bit_counts(words, bitmaps).where(often))))
    longer = stored(phrase_counts(words, bitmaps, 2).where(often))
    return single.where(often).union(longer).select("lang", F.col("phrase").cast("string").alias("phrase"), "words", F.col("n").alias("f")), totals


def _part(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("parts", start, length), " ")


def scored_phrases(phrases: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Phrases of two or more words with their lowest-scoring cut: ``a``, ``l``, ``r`` and ``score``.

    The score is ``floor(1000000 * a * a / (l * r))`` for ``a`` occurrences of
    the phrase and ``l`` and ``r`` of its two parts, exactly: in decimals
    where products may pass 64 bits.  Ties go to the cut nearest the start.
    """
    counts = phrases.select("lang", "phrase", "f")
    cuts = phrases.where("words > 1").select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    of_cut = lambda part, k: F.max(F.when(F.col("k") == k, F.col(part))).alias(f"{part}{k}")
    parts = [of_cut(part, k) for k in range(1, max_words) for part in ("l", "r")]
    product = lambda x, y: f"cast({x} as decimal(19,0)) * cast({y} as decimal(19,0))"

    def cut(k):
        small = f"a < 3000000 AND l{k} < 3000000000 AND r{k} < 3000000000"
        exact = f"cast(1000000 * ({product('a', 'a')}) div ({product(f'l{k}', f'r{k}')}) as long)"
        score = F.expr(f"CASE WHEN {small} THEN 1000000 * a * a div (l{k} * r{k}) ELSE {exact} END")
        return F.when(F.col(f"l{k}").isNotNull(), F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))

    joined = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(*parts)
    lowest = F.array_min(F.array(*[cut(k) for k in range(1, max_words)]))
    return joined.withColumn("cut", lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covered_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases (``lang``, ``phrase``) that stand inside a longer one in at least ``percent`` of their occurrences."""
    long = phrases.where("words > 2").withColumn("parts", F.split("phrase", " "))
    lengths = long.select("lang", "f", "parts", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("k"))
    inner = lengths.select("lang", "f", "parts", "k", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("k") + 1)).alias("at"))
    longest = inner.groupBy("lang", _part(F.col("at"), F.col("k")).alias("phrase")).agg(F.max("f").alias("longer"))
    return longest.join(phrases, ["lang", "phrase"]).where(F.lit(100) * F.col("longer") >= F.lit(percent) * F.col("f")).select("lang", "phrase")


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    covered_percent: int = COVERED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words of every language, by score.

    Words are separated by spaces and tabs, A-Z compare in lower case, and no
    phrase crosses a line break or one of ``.,;:!?``.  Returns ``lang``, ``rank``
    from 1, ``phrase``, its occurrences ``a``, those of the two parts of its
    lowest-scoring cut ``l`` and ``r``, all word occurrences of the language
    ``n``, and ``score``; ties go to more occurrences, then to the smaller
    text.  Phrases found mostly inside a longer one are left out.  Null texts
    have no words, a null language counts as ``und``, and repeated rows count
    each time.
    """
    phrases, totals = frequent_phrases(docs, text_column, lang_column, min_count, max_words)
    ranked = scored_phrases(phrases, max_words).join(covered_phrases(phrases, covered_percent), ["lang", "phrase"], "left_anti")
    order = (F.desc("score"), F.desc("a"), "phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)).alias("part")
    best = ranked.select("*", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language in the ``documents`` table."""
    return collocations(read_table(spark, data_dir, "documents"))
