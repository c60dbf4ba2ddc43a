"""Quality and toxicity ratings on texts the rules and the scorer can tell apart. All texts are made up."""

import random

import numpy as np

from bunseki.llm import quality

WORDS = [a + b for a in ("ka", "lo", "mi", "ta", "re") for b in ("sun", "nar", "vel", "tip", "os", "gra", "im", "ut")]


def test_ratings(spark):
    rng = random.Random(8)
    rows, people = [], []
    for i in range(3000):
        words = rng.choices(WORDS, k=rng.randrange(20, 80))
        kind = ("fine", "fine", "fine", "symbols", "shout", "loop", "toxic", "foreign")[i % 8]
        if kind in ("toxic", "foreign"):
            words[rng.randrange(len(words))] = "idiot" if kind == "toxic" else "blargo"
        text = " ".join(words)
        text = {"symbols": text.replace(" ", " ### "), "shout": text.upper(), "loop": " ".join(words[:4] * 1 + words[4:5] * 60)}.get(kind, text)
        rows.append((i, text, kind))
        if i % 3:
            people.append((i, int(kind in ("toxic", "foreign"))))
    odd = [(3000, None, "odd"), (3001, "", "odd"), (3001, "", "odd"), (3002, "fine words " * 30_000, "odd")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, keep string").repartition(3)
    got = quality.rate(docs, spark.createDataFrame(people, "doc_id long, toxic int")).collect()
    assert len(got) == 3004
    rated = {r.doc_id: r for r in got}
    share = lambda kinds, test: np.mean([test(rated[i]) for i, _, k in rows if k in kinds])
    assert share(("symbols", "shout", "loop"), lambda r: r.quality < 0.5) > 0.95
    assert share(("toxic", "foreign"), lambda r: r.toxic > 0.5) > 0.95
    assert share(("fine",), lambda r: r.keep) > 0.99
    assert quality.rate(docs.limit(0)).count() == 0


def test_vote_model_finds_the_reliable_labeller():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.2
    votes = np.stack([np.where(truth & (rng.random(20_000) < s), 1, -1) for s in (0.9, 0.6, 0.5)], axis=1)
    votes[rng.random(20_000) < 0.3, 0] = 0
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = quality.vote_model(patterns, counts.astype(float))[place] > 0.5
    assert (found == truth).mean() > 0.9
