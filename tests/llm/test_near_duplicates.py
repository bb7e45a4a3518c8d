"""SimHash fingerprints, links and groups against direct comparison."""

import numpy as np
import xxhash

from pitwall.llm import simhash


def _slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _lowest_reachable(rows):
    """Component ids by repeated direct comparison of all rows."""
    marks = {i: simhash.text_fingerprint(t) for i, t in rows}
    lowest = {i: i for i in marks}
    while True:
        after = {i: min(lowest[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4) for i in marks}
        if after == lowest:
            return lowest
        lowest = after


def test_fingerprint_matches_definition():
    for text in (None, "", " \n", "One", "one two three", "A b C d e f g A b C d", "é É x y z " * 9):
        assert simhash.text_fingerprint(text) == _slow_fingerprint(text)


def test_fingerprint_of_a_text_hashed_in_several_blocks(monkeypatch):
    monkeypatch.setattr(simhash, "_HASHES_AT_ONCE", 10)
    for words in (12, 13, 14, 23, 40):
        text = " ".join(f"w{i}" for i in range(words))
        assert simhash.text_fingerprint(text) == _slow_fingerprint(text)


def test_groups_match_direct_comparison(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[: 396 + i % 4])) for i in range(12)] + [(20, None), (21, ""), (22, "a b"), (23, "A  b"), (24, "other words here now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == _lowest_reachable(rows)


def test_near_pairs_are_all_pairs_within_the_radius():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 60, np.uint64)
    left = np.concatenate([base, base[:5], np.array([0, 0, 1, 2**64 - 1, 2**32 - 1], np.uint64)])
    right = np.concatenate([base ^ np.uint64(0b1011), base ^ np.uint64(0b111 << 31), np.array([0, 2**64 - 2, 31 << 32, 15 << 30], np.uint64)])
    for radius in (0, 3, 4, 64):
        near = [(i, j) for i, a in enumerate(left) for j, b in enumerate(right) if (int(a) ^ int(b)).bit_count() <= radius]
        found = [pair for i, j in simhash.near_pairs(left, right, radius) for pair in zip(i.tolist(), j.tolist())]
        assert sorted(found) == near
    assert not list(simhash.near_pairs(left[:0], right, 4)) and not list(simhash.near_pairs(left, right[:0], 4))


def test_fingerprints_with_set_bits_in_other_halves_are_not_compared():
    """Made-up fingerprints of 16 set bits each, in the upper or the lower half."""
    upper, lower = (np.uint64(0xFFFF) << np.arange(start, start + 16, dtype=np.uint64) for start in (32, 0))
    marks = np.concatenate([upper, lower])
    compared = [(i, j) for rows, columns in simhash.comparable(marks, marks, 4) for i in rows for j in columns]
    assert len(compared) == len(set(compared)) < len(marks) ** 2
    assert {(i, j) for i in range(16) for j in range(16)} <= set(compared)
    assert (0, 16) not in compared


def test_links_over_several_tiles_connect_all_near_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 5), np.uint64)
    marks = np.unique(np.concatenate([base, *(base ^ flips[:, k] for k in range(5))])).view(np.int64)
    frame = spark.createDataFrame([(int(m),) for m in marks], "mark long")
    links = simhash.fingerprint_links(frame, "mark", tile=16).collect()
    root = {int(m): int(m) for m in marks}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        assert bin((a ^ b) & (2**64 - 1)).count("1") <= 64
        root[find(a)] = find(b)
    near = [(int(a), int(b)) for a in marks for b in marks if bin((int(a) ^ int(b)) & (2**64 - 1)).count("1") <= 4]
    assert all(find(a) == find(b) for a, b in near)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    rows = [(2, "a b c d e", "x"), (1, "a b c d e", "y"), (1, "a b c d e", "y"), (None, "a b c d e", "z"), (3, None, None), (4, "something else entirely", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
