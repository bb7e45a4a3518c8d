"""Token counts of texts for a stored tokenizer, by table lookup.

Tokenizing every text in full repeats the same work for the same words.  Here
each text is cut at ASCII white space and the token counts of its words are
added up: frequent words from a small table that every task receives, the
others from a cache that each Python worker fills with the tokenizer itself.
Words are never shuffled.

Cutting there is exact for tokenizers that never join characters across
white space and drop it, such as word-level BPE.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
FREQUENT_WORDS = 20_000
WORD_BYTES = 64
"""Longest word (UTF-8 bytes) that the table of frequent words or a cache holds."""
CACHED_WORDS = 1_000_000
"""Words a worker's table holds before it starts anew from the frequent ones."""

SKETCHES_AT_ONCE = 64
"""About how many sketches of frequent words one task merges in each step, for up to ``64 ** 3`` input partitions."""

CONTEXT_WINDOW = 2048

_COUNTERS: dict[str, "TokenCounter"] = {}


def _lengths(tokenizer: Tokenizer, words: list[bytes]) -> dict[bytes, int]:
    texts = [w.decode("utf-8", "replace") for w in words]
    return dict(zip(words, map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))))


class TokenCounter:
    """Counts tokens with a table of word lengths: the frequent words, and others as they turn up, up to a bound."""

    def __init__(self, definition: str, frequent: dict[bytes, int]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.frequent = frequent
        self.known = dict(frequent)

    def count(self, text: str | None) -> int:
        words = (text or "").encode("utf-8", "replace").split()
        known = self.known
        missing = list(set(words).difference(known))
        if missing:
            known.update(_lengths(self.tokenizer, missing))
        total = sum(map(known.__getitem__, words))
        for word in missing:
            if len(word) > WORD_BYTES:
                del known[word]
        if len(known) > CACHED_WORDS:
            self.known = dict(self.frequent)
        return total


def _worker_counter(key: str, shared) -> TokenCounter:
    """This Python worker's counter, kept with its cache from task to task."""
    if key not in _COUNTERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core runs a task of its own
        _COUNTERS.clear()
        _COUNTERS[key] = TokenCounter(*shared.value)
    return _COUNTERS[key]


def frequent_words(docs: DataFrame, text_column: str = "text", words: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent words over all texts, by a mergeable sketch: about right in order, at most ``words`` of them.

    The sketches of the input's partitions merge in steps, so that no task reads them all.
    """
    every = docs.select(F.explode(F.split(text_column, r"[\x20\x09-\x0D]+")).alias("word"))
    short = every.where((F.octet_length("word") > 0) & (F.octet_length("word") <= WORD_BYTES))
    group = lambda size: F.pmod("part", F.lit(size)).alias("part")
    numbered = short.withColumn("part", F.spark_partition_id())
    sketches = numbered.groupBy(group(SKETCHES_AT_ONCE**2)).agg(F.expr(f"approx_top_k_accumulate(word, {4 * words})").alias("sketch"))
    merged = F.expr(f"approx_top_k_combine(sketch, {4 * words})").alias("sketch")
    whole = sketches.groupBy(group(SKETCHES_AT_ONCE)).agg(merged).groupBy(group(1)).agg(merged)
    top = whole.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {words})")).alias("top"))
    return [row["item"] for row in top.select("top.item").collect()]


def token_count(text: Column, docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> Column:
    """Column with the number of tokens of ``text``; ``docs`` supplies the frequent words.

    The tokenizer is read once on the Spark driver and sent to the tasks with
    the table of frequent words, at most :data:`FREQUENT_WORDS` entries of
    :data:`WORD_BYTES` bytes.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    words = [w.encode("utf-8") for w in frequent_words(docs, text_column)]
    table = _lengths(Tokenizer.from_str(definition), words)
    shared = docs.sparkSession.sparkContext.broadcast((definition, table))
    key = hashlib.sha256(repr((definition, words)).encode()).hexdigest()

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        return texts.map(_worker_counter(key, shared).count).astype("int64")

    return counts(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", limit: int = CONTEXT_WINDOW) -> DataFrame:
    """Size of every text: ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    One row per input row.  A null text counts as empty: no bytes, no tokens.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.col(id_column),
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(text, docs, tokenizer_path, text_column).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table; the tokenizer folder defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), path)
