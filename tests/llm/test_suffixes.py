"""Removed bytes against every string of every text held in one dictionary."""

import random
from collections import Counter

from bunseki.llm import suffixes


def plain(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), bytes(b for b, g in zip(t, gone) if not g), spans))
    return out


def test_removed_bytes(spark):
    rng = random.Random(9)
    words = ["sun", "a", "né", "lorem", "of", "the", "12", ".\n", "tip", "vela"]
    make = lambda n: " ".join(rng.choices(words, k=n))
    shared = [make(60), make(90), make(45)]
    texts = [make(rng.randrange(80)) + rng.choice(shared)[rng.randrange(60):] + make(rng.randrange(80)) for _ in range(80)]
    texts += [texts[0], texts[1], texts[2][:150] + "X" + texts[2][150:], "", None, "ab " * 700, "ab " * 300 + "z", "q" * 199, "r" * 200, "s" * 201, make(9000)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(5, texts[5], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at int").repartition(4)
    got = sorted((r.doc_id, r.n_bytes, r.kept, r.n_spans) for r in suffixes.remove_repeats(docs).collect())
    want = plain([(t or "").encode() for _, t, _ in rows], 200)
    assert got == sorted((i, n, bytearray(k), s) for (i, *_), (n, k, s) in zip(rows, want))
    assert sum(len(k) for _, _, k, _ in got) < sum(n for _, n, _, _ in got)


def test_empty_table(spark):
    assert suffixes.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
