"""Ranked documents against scoring every document for every item in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from bunseki.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(plain_terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_same_ranking_as_scoring_everything(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"{w}{i}" for i in range(60) for w in ("a", "É", "本", "Zz")]
    sentence = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, weights=[1 / (x + 1) for x in range(len(words))], k=n))
    docs = [(i, sentence(rng.randrange(0, 60))) for i in range(700)] + [(None, sentence(30)), (800, None), (801, ""), (802, "?!")]
    docs += [(900 + i, docs[5][1]) for i in range(40)] + [(5, docs[5][1]), (1000, "x " * 50_000 + "a0 A0")]
    items = {i: sentence(rng.choice([1, 5, 30, 90])) for i in range(30)} | {40: docs[5][1], 41: "nowhere", 42: None, 43: "a0 a0 A0"}
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(3)
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    expected = sorted(plain_ranking(docs, items, 20), key=lambda r: r[:2])
    monkeypatch.setattr(ranked_search, "CELLS", 20_000)
    for at_once in (500, 12):
        got = ranked_search.ranked(frame, asked, k=20, items_at_once=at_once).collect()
        assert sorted(map(tuple, got), key=lambda r: r[:2]) == expected


def test_hopeless_groups_are_not_scored():
    rng = np.random.default_rng(3)
    impact = (rng.random((40, 3000)) < 0.1) * rng.integers(1, 100, (40, 3000)).astype(float)
    impact[:, 100:110] = 100.0
    best = ranked_search.Best(10)
    assert ranked_search.search_block(best, np.arange(3000), impact, np.ones(40)) < 300
    assert best.ids.tolist() == list(range(100, 110)) and set(best.scores) == {4000}


def test_long_texts_are_cut_between_terms(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "CHUNK_BYTES", 50)
    docs = [(1, "one two " * 40 + "three"), (2, "z" * 500 + " three"), (3, "three")]
    items = {7: "three two", 8: "z" * 500}
    pieces = [p[0].as_py() for p in ranked_search._pieces(pa.array([docs[0][1]]))]
    assert len(pieces) > 5 and b"".join(pieces).decode() == docs[0][1]
    got = ranked_search.ranked(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranking(docs, items, 50))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked(docs.limit(0), items).count() == 0
    assert ranked_search.ranked(docs, items.limit(0)).count() == 0
