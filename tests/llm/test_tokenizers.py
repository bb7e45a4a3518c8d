"""Token counts and byte-level BPE against the tokenizer libraries."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from pitwall.llm import byte_bpe, token_counts

TEXTS = [None, "", "  \n\n x", "It's 12 o'clock<|endoftext|>now", "\x1c\x85　a b", "naïve  ÉTÉ é", "a" * 3000, "thein" * 400 + " end"]


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_counts_match_library(spark, folder):
    path = os.path.join(folder, token_counts.TOKENIZER_FILE)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs, path).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode())
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_encoding_matches_library_and_decodes(folder):
    ranks = byte_bpe.read_ranks(os.path.join(folder, byte_bpe.RANKS_FILE))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    codec, pick = byte_bpe.ByteBpe(ranks), random.Random(5)
    made = ["".join(pick.choice("abthe éß1 \n") for _ in range(500)) for _ in range(50)]
    for text in [t for t in TEXTS if t] + made:
        (ids,) = codec.encode([text])
        assert ids.tolist() == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_long_and_repeating_pieces_match_library(folder):
    ranks = byte_bpe.read_ranks(os.path.join(folder, byte_bpe.RANKS_FILE))
    library = tiktoken.Encoding("test", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    codec, pick = byte_bpe.ByteBpe(ranks), random.Random(6)
    tokens = [t for t in ranks if len(t) > 2]
    made = [b"".join(pick.choice(tokens)[: pick.randint(1, 9)] for _ in range(60)).decode("utf-8", "ignore") for _ in range(500)]
    made += ["a" * 50_000, "ab" * 50_000, "=" * 9_999, "hahaha" * 5_000, "日本" * 3_000]
    ids, ends = codec.merge([text.encode() for text in made])
    start = 0
    for text, end in zip(made, ends):
        assert ids[start:end].tolist() == library.encode_ordinary(text)
        start = end


def test_made_up_ranks_whose_merges_turn_back():
    """New pairs may come before the rest of a bucket, and some tokens can't be reached by merges."""
    pick = random.Random(7)
    for _ in range(60):
        tokens = {bytes([x]) for x in range(256)}
        while len(tokens) < 256 + 25:
            tokens.add(bytes(pick.choices(b"abc", k=pick.randint(2, 5))))
        longer = [t for t in tokens if len(t) > 1]
        pick.shuffle(longer)
        ranks = {bytes([x]): x for x in range(256)} | {t: 256 + i for i, t in enumerate(longer)}
        library = tiktoken.Encoding("test", pat_str=r"\p{L}+| +", mergeable_ranks=ranks, special_tokens={})
        codec = byte_bpe.ByteBpe(ranks)
        texts = [" ".join("".join(pick.choices("abc", k=pick.randint(1, 40))) for _ in range(20)).replace(" ", "  ") for _ in range(5)]
        codec.split = lambda text: [p for p in text.replace("  ", "\0  \0").split("\0") if p]
        assert [ids.tolist() for ids in codec.encode(texts)] == [library.encode_ordinary(text) for text in texts]


def test_queue_gives_lowest_rank_first():
    queue = byte_bpe.RankQueue(50_000)
    queue.add_all(np.array([49_999, 64, 4096, -1, 0, 63, 64]), np.arange(7))
    queue.add(64, np.array([1]))
    taken = [queue.take() for _ in range(5)]
    assert [(rank, places.tolist()) for rank, places in taken] == [(0, [4]), (63, [5]), (64, [1, 6]), (4096, [2]), (49_999, [0])]
    assert not queue.top and not any(queue.low) and not any(queue.middle)


def test_round_trip_of_null_and_empty(spark, folder):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    rows = byte_bpe.round_trip(docs, os.path.join(folder, byte_bpe.RANKS_FILE)).collect()
    assert {r.n_tokens for r in rows} == {0} and len({r.decoded_sha256 for r in rows}) == 1
