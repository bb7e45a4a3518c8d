"""Search for benchmark items inside training documents.

Items are short and documents long, so the share of common shingles between
the two says little.  Documents are therefore cut into blocks about as long as
the items looked for: items are partitioned by size, and for each partition
every block gets a MinHash signature.  An item is a candidate for a document
if it agrees with one of its blocks in any minimum, and is reported if enough
of its shingles really occur in the document.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.support import free_name
from pitwall.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
"""Least share of an item's shingles that a document must hold."""

MINIMA = 32
"""Hash functions of a signature.

A contained item fills at least a third of some block of its partition, so
all 32 minima miss it with a chance below one in 100,000.
"""

ITEM_BYTES = 8_000_000
"""Text of benchmark items sent to the tasks at once; a larger benchmark is searched for in several parts."""

_WORDS_AT_ONCE = 50_000
_NUMBERS = np.random.default_rng(0).integers(0, 2**63, 1024 + SHINGLE_WORDS + MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
_BY_BYTE, _BY_WORD, _BY_MINIMUM = np.split(_NUMBERS, [1024, 1024 + SHINGLE_WORDS])
_BY_MINIMUM = _BY_MINIMUM.astype(np.uint32)
_TABLE = 2**20 - 1


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def _shingles(words: list[bytes]) -> set[bytes]:
    return set(map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)))))


def _shingle_hashes(words: list[bytes]) -> np.ndarray:
    """32-bit hashes of the shingles that start at each word but the last four."""
    text = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(text == 32) + 1
    starts = np.concatenate([[0], ends[:-1]])
    place = (np.arange(len(text), dtype=np.int32) - np.repeat(starts.astype(np.int32), ends - starts)) & 1023
    word = np.add.reduceat(_BY_BYTE[place] * text, starts)
    word = (word ^ (word >> np.uint64(29))) * _BY_BYTE[0]
    size = len(word) - SHINGLE_WORDS + 1
    total = reduce(np.add, (word[k : k + size] * _BY_WORD[k] for k in range(SHINGLE_WORDS)))
    return ((total ^ (total >> np.uint64(29))) >> np.uint64(16)).astype(np.uint32)


class ItemIndex:
    """MinHash index of benchmark items, partitioned by size."""

    def __init__(self, items: list[tuple[object, str]]):
        self.items = [(key, found) for key, text in items if (found := _shingles(_words(text)))]
        by_size: dict[int, list[tuple[int, int, int]]] = {}
        for i, (_, shingles) in enumerate(self.items):
            size = 1 << (len(shingles).bit_length() - 1)
            hashes = _shingle_hashes([word for shingle in shingles for word in shingle.split(b" ")])[::SHINGLE_WORDS]
            by_size.setdefault(size, []).extend((i, k, int((hashes * _BY_MINIMUM[k]).min())) for k in range(MINIMA))
        self.partitions = []
        for size, entries in sorted(by_size.items()):
            values = np.array([k << 32 | v for _, k, v in entries])
            order = np.argsort(values)
            table = np.zeros(_TABLE + 1, bool)
            table[values & _TABLE] = True
            self.partitions.append((size, values[order], np.array([i for i, _, _ in entries])[order], table))

    def _candidates(self, hashes: np.ndarray, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text and item that agree in a minimum; the hashes of ``texts[i]`` are those from ``starts[i]`` to ``ends[i]``."""
        found: set[tuple[int, int]] = set()
        least = self.partitions[0][0]
        blocks = -(-(ends - starts) // least)
        opens = np.cumsum(blocks) - blocks
        owner = np.repeat(np.arange(len(texts)), blocks)
        number = np.arange(len(owner)) - opens[owner]
        places = starts[owner] + least * number + np.arange(least)[:, None]
        laid = hashes[np.minimum(places, ends[owner] - 1)]
        joined = [np.flatnonzero(number % (size // least) == 0) for size, *_ in self.partitions]
        for k in range(MINIMA):
            minima = (laid * _BY_MINIMUM[k]).min(axis=0)
            for (_, values, items, table), firsts in zip(self.partitions, joined):
                longer = np.minimum.reduceat(minima, firsts)
                near = np.flatnonzero(table[longer & np.uint32(_TABLE)])
                wanted = longer[near].astype(np.int64) | k << 32
                first, end = (np.searchsorted(values, wanted, side) for side in ("left", "right"))
                for b, x, y in zip(near[first < end], first[first < end], end[first < end]):
                    found.update((int(texts[owner[firsts[b]]]), int(i)) for i in items[x:y])
        return found

    def search(self, texts) -> list[list[tuple[object, int, int]]]:
        """For each text, the contained items: key, shingles found, shingles in all."""
        results: list[list] = [[] for _ in texts]
        waiting: list[tuple[int, list[bytes]]] = []
        size = 0

        def settle():
            hashes = _shingle_hashes([w for _, part in waiting for w in part])
            lengths = np.array([len(part) for _, part in waiting])
            ends = np.cumsum(lengths)
            pairs.update(self._candidates(hashes, np.array([t for t, _ in waiting]), ends - lengths, ends - SHINGLE_WORDS + 1))
            waiting.clear()

        pairs: set[tuple[int, int]] = set()
        for t, text in enumerate(texts if self.items else []):
            words = _words(text)
            for start in range(0, len(words) - SHINGLE_WORDS + 1, _WORDS_AT_ONCE):
                part = words[start : start + _WORDS_AT_ONCE + SHINGLE_WORDS - 1]
                waiting.append((t, part))
                size += len(part)
                if size > _WORDS_AT_ONCE:
                    settle()
                    size = 0
        if waiting:
            settle()
        held, shingles = None, set()
        for t, i in sorted(pairs):
            if t != held:
                held, shingles = t, _shingles(_words(texts[t]))
            key, wanted = self.items[i]
            common = len(wanted & shingles)
            if common >= CONTAINMENT * len(wanted):
                results[t].append((key, common, len(wanted)))
        return results


def contained_items(text: Column, benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Column:
    """Column with the benchmark items that ``text`` contains: array of ``item_id``, ``found`` and ``shingles``.

    An item is contained if at least 80 % of its five-word shingles occur in
    the text, wherever they stand.  Words are separated by ASCII white space
    and A-Z compare in lower case.  Null texts, and texts and items of fewer
    than five words, have no shingles and match nothing.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(id_column).alias("key"), F.col(text_column).alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // ITEM_BYTES
    kind = f"array<struct<item_id: {benchmark.schema[id_column].dataType.simpleString()}, found: int, shingles: int>>"

    def search(part: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast([(row["key"], row["text"]) for row in rows])
        indexes: list[ItemIndex] = []

        @F.pandas_udf(kind)
        def matches(texts: pd.Series) -> pd.Series:
            if not indexes:
                indexes.append(ItemIndex(shared.value))
            found = indexes[0].search(texts.tolist())
            return pd.Series([[dict(zip(("item_id", "found", "shingles"), x)) for x in row] for row in found], dtype=object)

        return matches(text)

    return F.concat(*[search(part) for part in range(parts)])


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains: ids, ``found`` and ``shingles``.  Clean documents have none."""
    found = docs.select(F.col(id_column), contained_items(F.col(text_column), benchmark).alias("items"))
    return found.select(id_column, F.explode("items").alias("item")).select(id_column, "item.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """Documents that contain no benchmark item, with their columns unchanged."""
    name = free_name(docs, "items")
    return docs.withColumn(name, contained_items(F.col(text_column), benchmark)).where(F.size(name) == 0).select(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the ``documents`` table that contain items of the ``benchmark`` table."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
