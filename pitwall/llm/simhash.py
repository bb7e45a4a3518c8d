"""SimHash near-duplicate detection by tiled exact comparison of fingerprints.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
within a few differing bits are linked, and documents joined by links form a
group.  No link is missed: distinct fingerprints are packed into tiles of one
population count each, and every pair of tiles whose population counts differ
by no more than the radius is compared with numpy: each fingerprint with all
that the set bits in its two halves do not rule out.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.support import attach_groups, free_name, stored
from pitwall.session import checkpoint_dir
from pitwall.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
TILE = 65_536
"""Fingerprints in a full tile (512 KB)."""

_HASHES_AT_ONCE = 65_536
_ROWS, _COLUMNS = 32, 4_096


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as an unsigned 64-bit number.

    Words are separated by ASCII white space and A-Z compare in lower case.
    A bit is set if it is set in more than half of the shingles' XXH64 hashes
    (seed 42), repeated shingles counting each time.  A text with fewer words
    than a shingle is one shingle; a text without words, or null, has
    fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingle_words = min(shingle_words, len(words))
    n = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    ones = np.zeros(64, np.int64)
    for _ in range(0, n, _HASHES_AT_ONCE):
        some = np.fromiter(islice(hashes, _HASHES_AT_ONCE), "<u8")
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text, shingle_words: int = SHINGLE_WORDS):
    """Column of fingerprints (as signed 64-bit numbers) of a text column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def _half_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Numbers of set bits in the upper and in the lower halves, as two rows."""
    halves = np.stack([fingerprints >> np.uint64(32), fingerprints & np.uint64(0xFFFF_FFFF)])
    return np.bitwise_count(halves).astype(np.int8)


def comparable(left: np.ndarray, right: np.ndarray, radius: int):
    """Yield index arrays ``(rows, columns)``: each ``left[rows]`` has to be compared with each ``right[columns]``.

    Two fingerprints differ in at least as many bits as the counts of set bits
    in their upper halves do, and those in their lower halves on top.  Pairs
    whose counts alone differ by more than the radius are left out.
    """
    counts_left, counts_right = _half_counts(left), _half_counts(right)
    for counts in np.unique(counts_left, axis=1).T[:, :, None]:
        rows = np.flatnonzero((counts_left == counts).all(0))
        columns = np.flatnonzero(np.abs(counts_right - counts).sum(0) <= radius)
        yield rows, columns


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int):
    """Yield index arrays ``(i, j)`` of all ``left[i]``, ``right[j]`` within ``radius`` differing bits."""
    for rows, columns in comparable(left, right, radius):
        for c in range(0, len(columns), _COLUMNS):
            some_columns = columns[c : c + _COLUMNS]
            others = right[some_columns]
            for r in range(0, len(rows), _ROWS):
                some_rows = rows[r : r + _ROWS]
                near = np.bitwise_count(left[some_rows, None] ^ others) <= radius
                if near.any():
                    i, j = np.divmod(np.flatnonzero(near), len(others))
                    yield some_rows[i], some_columns[j]


def _forest(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all near pairs do, at most one per fingerprint."""
    nodes = np.concatenate([left, right])
    root = np.arange(len(nodes))
    for i, j in near_pairs(left, right, radius):
        j = j + len(left)
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := root[root], root):
                root = up
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def fingerprint_links(fingerprints: DataFrame, column: str, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (``a``, ``b``) that connect all values of ``column`` within ``radius`` differing bits.

    ``column`` must hold distinct non-null fingerprints.  Only the number of
    fingerprints per population count (65 rows) reaches the Spark driver.
    """
    ones = F.bit_count(column)
    sizes = {r[0]: r[1] for r in fingerprints.groupBy(ones).count().collect()}
    first, last, total = {}, {}, 0
    for p in range(65):
        first[p] = total
        total += -(-sizes.get(p, 0) // tile)
    for p in range(65):
        last[p] = first.get(p + radius + 1, total) - 1
    table = lambda numbers: F.array(*[F.lit(numbers[p]) for p in range(65)])
    count = {p: max(1, first.get(p + 1, total) - first[p]) for p in range(65)}
    tiles = (
        fingerprints.select(F.col(column).alias("f"), ones.alias("p"))
        .select("f", "p", (table(first)[F.col("p")] + F.pmod(F.xxhash64("f"), table(count)[F.col("p")]).cast("int")).alias("tile"))
        .groupBy("tile", "p")
        .agg(F.collect_list("f").alias("fs"))
        .checkpoint()
    )
    left = tiles.select(F.col("fs").alias("left"), F.explode(F.sequence("tile", table(last)[F.col("p")])).alias("tile"))
    pairs = left.join(tiles.select("tile", F.col("fs").alias("right")), "tile").select("left", "right")

    def compare(frames):
        for frame in frames:
            for a, b in zip(frame["left"], frame["right"]):
                x, y = _forest(np.asarray(a, np.int64).view(np.uint64), np.asarray(b, np.int64).view(np.uint64), radius)
                yield pd.DataFrame({"a": x.view(np.int64), "b": y.view(np.int64)})

    return pairs.mapInPandas(compare, "a long, b long")


def _groups(marked: DataFrame, mark: str, order, radius: int) -> DataFrame:
    """For each distinct fingerprint ``mark``, its number of ``copies`` and the lowest ``order`` value of its group, as ``first``."""
    nodes = marked.groupBy(mark).agg(F.min(order).alias("own"), F.count("*").alias("copies")).checkpoint()
    roots = connected_components(fingerprint_links(nodes, mark, radius)).withColumnsRenamed({"node": mark, "component": "root"})
    placed = nodes.join(roots, mark, "left").withColumn("root", F.coalesce("root", mark)).checkpoint()
    firsts = placed.groupBy("root").agg(F.min("own").alias("first"), F.count("*").alias("members"))
    return attach_groups(placed, firsts, "root", "members", mark).select(mark, "copies", "first")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns the id column, ``fingerprint`` (signed 64-bit) and
    ``component_id``, the lowest id reachable over links, itself included.
    One row per input row; repeated rows stay repeated.  Null and empty texts
    share fingerprint 0 and so one group.  Null ids take part in links but
    name a group only if it has no other id (then null).
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select(
        F.col(id_column).alias("id"), fingerprint_column(F.col(text_column), shingle_words).alias("fingerprint")
    ).checkpoint()
    groups = _groups(marked, "fingerprint", "id", radius).checkpoint()
    return attach_groups(marked, groups, "fingerprint", "copies", "id").select(
        F.col("id").alias(id_column), "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the lowest id (null ids last).

    All columns stay as they are.  Of repeated rows with that id one stays.
    """
    checkpoint_dir(docs.sparkSession)
    mark, row = free_name(docs, "fingerprint"), free_name(docs, "row")
    marked = stored(
        docs.withColumns({mark: fingerprint_column(F.col(text_column), shingle_words), row: F.monotonically_increasing_id()})
    )
    order = F.struct(F.col(id_column).isNull(), F.col(id_column), F.col(row).alias("row"))
    kept = _groups(marked.select(id_column, mark, row), mark, order, radius).select(F.col("first.row").alias(row)).distinct()
    return marked.join(kept, row, "left_semi").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document in the ``documents`` table, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
