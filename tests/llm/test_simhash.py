"""Near-duplicate groups against fingerprints and links worked out pair by pair."""

import itertools
import random

import pytest
import xxhash

from bunseki.llm import simhash

WORDS = [f"w{i}" for i in range(400)]


def plain_fingerprint(text):
    words = [w for w in text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts():
    """Made-up documents: a text with many light edits, copies, empty, short and very long ones."""
    rng = random.Random(5)
    base = rng.choices(WORDS, k=300)
    rows = []
    for _ in range(40):
        edited = list(base)
        edited[rng.randrange(300)] = "Edited"
        rows.append(" ".join(edited))
    rows += [" ".join(rng.choices(WORDS, k=n)) for n in (1, 2, 3, 4, 5, 60, 20000)] + ["", None, "  ", rows[0], rows[0], "É a b c d"]
    return [(i, t, "x", i) for i, t in enumerate(rows)]


def test_groups_match_all_pairs(spark):
    rows = texts()
    got = {r.doc_id: (r.fp, r.component_id) for r in
           simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string, rep long")).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t, *_ in rows}
    assert {i: fp % 2 ** 64 for i, (fp, _) in got.items()} == prints
    root = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    assert {i: c for i, (_, c) in got.items()} == root
    assert len(set(root.values())) < len(root) - 20


@pytest.mark.parametrize("radius", [1, 4])
def test_some_mask_avoids_any_differing_bits(radius):
    masks = simhash.covering_masks(radius)
    rng = random.Random(1)
    for _ in range(3000):
        bits = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(m & bits == 0 for m in masks)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
