"""Byte-level BPE: encoding texts to token ids and decoding them again.

Texts are cut into pieces by a split pattern and each piece is merged by rank,
lowest first.  Waiting merges lie in one bucket per rank; a hierarchical
bitmap over the ranks finds the next bucket by its first set bit, so a merge
costs the same however long a piece is.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.support import free_name, text_blocks
from pitwall.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
"""Contractions, then words, numbers and other signs with at most one space before, then white space."""

CACHE_BYTES = 100 * 2**20
"""About how much memory the pieces that a worker knows may take before it starts anew."""
_PIECE_BYTES = 200
"""Memory of a known piece besides its characters and ids."""

CHARACTERS_AT_ONCE = 500_000
"""Texts are cut into pieces together up to about this length."""

_CODECS: dict[str, "ByteBpe"] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file of ``base64(token) rank`` lines."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class RankQueue:
    """Buckets of positions under integer ranks; gives the bucket of the lowest rank first.

    Three bitmap levels of 64 bits each cover up to ``64 ** 3`` ranks.  Level
    0 marks the ranks that have a bucket, each level above the non-zero words
    of the level below.
    """

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.low = [0] * ((ranks >> 6) + 1)
        self.middle = [0] * ((ranks >> 12) + 1)
        self.top = 0

    def add(self, rank: int, positions: np.ndarray) -> None:
        """Put positions into the bucket of a rank."""
        if rank in self.buckets:
            self.buckets[rank].append(positions)
            return
        self.buckets[rank] = [positions]
        self.low[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def add_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Put every position into the bucket of its rank; ranks below 0 have none."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(ranks)]):
            if (rank := int(ranks[start])) >= 0:
                self.add(rank, positions[start:end])

    def take(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions in order; the queue must not be empty."""
        a = (self.top & -self.top).bit_length() - 1
        b = a << 6 | (self.middle[a] & -self.middle[a]).bit_length() - 1
        rank = b << 6 | (self.low[b] & -self.low[b]).bit_length() - 1
        self.low[b] &= self.low[b] - 1
        if not self.low[b]:
            self.middle[a] &= self.middle[a] - 1
            if not self.middle[a]:
                self.top &= self.top - 1
        added = self.buckets.pop(rank)
        return rank, added[0] if len(added) == 1 else np.unique(np.concatenate(added))


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.numerals = [str(rank) for rank in range(len(self.tokens))]
        self.longest = max(map(len, ranks))
        self.octet_ranks = np.array([ranks[bytes([x])] for x in range(256)])
        halves = [
            (left << 32 | right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        self.pairs, self.merged = np.array(sorted(halves)).T.copy()
        self.turns_back = np.zeros(len(self.tokens), bool)
        for part in (self.pairs >> 32, self.pairs & 2**32 - 1):
            self.turns_back[part[self.merged < part]] = True
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.forget()

    def forget(self) -> None:
        """Start with no known pieces."""
        self.number: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)
        self.known_bytes = 0

    def _pair_ranks(self, left, right) -> np.ndarray:
        """Ranks of the tokens that pairs of tokens merge to, -1 where there is none."""
        pair = np.left_shift(left, 32, dtype=np.int64) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    @staticmethod
    def _every_other(positions: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The positions that merge from the left: where pairs overlap, every other one."""
        apart = np.append(True, after[positions[:-1]] != positions[1:])
        if apart.all():
            return positions
        number = np.arange(len(positions))
        return positions[(number - np.maximum.accumulate(np.where(apart, number, 0))) % 2 == 0]

    def _until_turn(self, rank: int, positions: np.ndarray, tokens, after, before, starts) -> np.ndarray:
        """How many of the positions merge before a new pair comes that has a lower rank, as a mask.

        Merging one by one from the left, each new token first meets the old
        token on its right, and on its left a token that may be new.  After
        the first such pair, the rest of its piece must wait.
        """
        end = after[after[positions]]
        left = np.where(starts[positions], 0, tokens[before[positions]])
        left[1:][end[:-1] == positions[1:]] = rank
        right_rank = np.where(starts[end], -1, self._pair_ranks(np.full(len(end), rank), tokens[end]))
        left_rank = np.where(starts[positions], -1, self._pair_ranks(left, np.full(len(left), rank)))
        turns = ((right_rank >= 0) & (right_rank < rank)) | ((left_rank >= 0) & (left_rank < rank))
        if not turns.any():
            return np.ones(len(positions), bool)
        piece = np.cumsum(starts)[positions]
        before_this = np.cumsum(turns) - turns
        first = np.searchsorted(piece, piece)
        return before_this == before_this[first]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after another, and where each piece ends in them; no piece may be empty.

        All pieces are merged together in one linked list of tokens, known by
        the position of their first byte; no merge crosses the start of a
        piece.  A whole bucket is merged at once.  Entries of the queue whose
        pair has changed since are skipped.
        """
        octets = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(piece) for piece in pieces])
        starts = np.zeros(len(octets) + 1, bool)
        starts[0] = starts[ends] = True
        tokens = np.append(self.octet_ranks[octets], 0)
        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        waiting = np.where(starts[1:], -1, self._pair_ranks(tokens[:-1], tokens[1:]))
        queue = RankQueue(len(self.tokens))
        queue.add_all(waiting, np.arange(len(octets)))
        while queue.top:
            rank, positions = queue.take()
            positions = positions[waiting[positions] == rank]
            if len(positions) > 1:
                merging = self._every_other(positions, after)
                if self.turns_back[rank]:
                    now = self._until_turn(rank, merging, tokens, after, before, starts)
                    if not now.all():
                        queue.add(rank, positions)
                        merging = merging[now]
                positions = merging
            second = after[positions]
            end = after[second]
            after[positions], before[end] = end, positions
            tokens[positions], tokens[second] = rank, -1
            waiting[positions] = waiting[second] = -1
            changed = np.concatenate([positions[~starts[end]], before[positions[~starts[positions]]]])
            new = self._pair_ranks(tokens[changed], tokens[after[changed]])
            waiting[changed] = new
            queue.add_all(new, changed)
        stay = tokens[:-1] >= 0
        return tokens[:-1][stay].astype(np.int32), np.cumsum(stay)[ends - 1]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not known yet and append their ids to the known ones."""
        data = [piece.encode("utf-8", "replace") for piece in pieces]
        ids, ends = self.merge(data)
        whole = np.array([self.ranks.get(piece, -1) for piece in data])
        split = (whole >= 0) & (np.diff(ends, prepend=0) > 1)
        if split.any():  # tokens that no merges lead to
            sizes = np.diff(ends, prepend=0)
            first = np.repeat(ends - sizes, sizes) == np.arange(len(ids))
            ids = np.where(np.repeat(split, sizes), np.repeat(whole, sizes), ids)[first | ~np.repeat(split, sizes)].astype(np.int32)
            ends = np.cumsum(np.where(split, 1, sizes))
        self.known_bytes += len(pieces) * _PIECE_BYTES + sum(map(len, data)) + ids.nbytes
        self.ends = np.append(self.ends, ends + len(self.ids))
        self.ids = np.append(self.ids, ids)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text.

        Texts become lists of piece numbers first; the pieces new to this
        worker are then merged all at once.
        """
        if self.known_bytes > CACHE_BYTES:
            self.forget()
        number, new, numbered = self.number, [], []
        for block in text_blocks(texts, CHARACTERS_AT_ONCE):
            cut = [self.split(text) for text in block]
            unknown = set().union(*cut).difference(number)
            number.update(zip(unknown, range(len(number), len(number) + len(unknown))))
            new += unknown
            numbered += [np.fromiter(map(number.__getitem__, pieces), np.int32, len(pieces)) for pieces in cut]
        if new:
            self._learn(new)
        encoded = []
        for pieces in numbered:
            first = self.ends[pieces]
            sizes = self.ends[pieces + 1] - first
            upto = np.cumsum(sizes)
            encoded.append(self.ids[np.repeat(first - upto + sizes, sizes) + np.arange(sizes.sum())])
        return encoded

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.asarray(ids).tolist()))

    def round_trip(self, texts: list[str]):
        """Yield for each text its number of tokens and the SHA-256 digests of its ids and of the bytes decoded from them."""
        for ids in self.encode(texts):
            listed = ",".join(map(self.numerals.__getitem__, ids.tolist()))
            yield len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(self.decode(ids)).hexdigest()


def _worker_codec(key: str, ranks) -> ByteBpe:
    """This Python worker's codec, kept with its cache from task to task."""
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = ByteBpe(ranks.value)
    return _CODECS[key]


def _shared_ranks(ranks_path: str) -> tuple[str, Broadcast]:
    """Name and broadcast of the ranks in a file, which the Spark driver reads."""
    ranks = read_ranks(ranks_path)
    return hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest(), SparkSession.active().sparkContext.broadcast(ranks)


def encode_column(text: Column, ranks_path: str) -> Column:
    """Column of token ids (array of int) of a text column; null texts have no tokens."""
    shared = _shared_ranks(ranks_path)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        encoded = _worker_codec(*shared).encode([t or "" for t in texts])
        return pd.Series(encoded, dtype=object, index=texts.index)

    # Spark would otherwise encode again for every use of the column.
    return encode.asNondeterministic()(text)


def decode_column(ids: Column, ranks_path: str) -> Column:
    """Column of the bytes that token ids stand for."""
    shared = _shared_ranks(ranks_path)

    @F.pandas_udf("binary")
    def decode(lists: pd.Series) -> pd.Series:
        run = _worker_codec(*shared).decode
        return pd.Series([run(x) for x in lists], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text: the id column and ``token_ids``, one row per input row.  A null text has no tokens."""
    return docs.select(F.col(id_column), encode_column(F.col(text_column), ranks_path).alias("token_ids"))


def round_trip(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both: ids joined by commas, and bytes.

    One row per input row.  All steps share one pass over the texts, so token
    ids never leave the Python worker.  A null text counts as empty.
    """
    shared = _shared_ranks(ranks_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        rows = _worker_codec(*shared).round_trip([t or "" for t in texts])
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    found = free_name(docs, "digests")
    return docs.select(F.col(id_column), digests.asNondeterministic()(F.col(text_column)).alias(found)).select(id_column, f"{found}.*")


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the ``documents`` table; the tokenizer folder defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return round_trip(read_table(spark, data_dir, "documents"), path)
