"""Language-model scores against counts taken word by word."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bunseki.llm import language_model
from bunseki.llm.language_model import score_texts


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) + [None]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = [f"v{i}" for i in range(300)]
    follow = {v: rng.choices(vocabulary, k=3) for v in vocabulary}
    out = []
    for i in range(400):
        said = [rng.choice(vocabulary)]
        while len(said) < i % 60:
            said.append(rng.choice(follow[said[-1]] if rng.random() < 0.8 else vocabulary))
        out.append((i, " ".join(said).capitalize(), i % 5 != 0))
    return out + [(400, None, True), (401, "", False), (402, " \n\x1c É\x85é new", False), (402, "same id v1", True), (403, "v1 " * 50_000, False)]


@pytest.mark.parametrize("part_bytes", [language_model.PART_BYTES, 20_000])
def test_scores(spark, rows, monkeypatch, part_bytes):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(6)
    got = sorted(score_texts(docs, F.col("learn")).collect(), key=lambda r: (r.doc_id, r.held_out))
    train = Counter(w for _, t, learn in rows if learn for w in words(t or ""))
    total = sum(train.values())
    assert len(got) == len(rows)
    for r, (doc_id, text, learn) in zip(got, sorted(rows, key=lambda r: (r[0], not r[2]))):
        said = words(text or "")
        assert (r.doc_id, r.held_out, r.n_tokens, r.train_tokens) == (doc_id, not learn, len(said), total)
        assert r.n_known == sum(train[w] > 0 for w in said)
        assert math.isclose(r.base_score, sum(math.log10((train[w] + 1) / (total + len(train) + 1)) for w in said), rel_tol=1e-9)
        assert r.score < 0
    held_out = [r for r in got if r.held_out and r.doc_id < 400]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_no_rows_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(docs, F.lit(False)).first().n_known == 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_the_rarest_words_keep_their_share_in_large_corpora():
    for total in (1, 2, 1000, 5_000_000_000):
        n = language_model.bins(total)
        lowest = int(language_model._bin(np.array([1 / total]))[0])
        assert lowest < n
        assert math.isclose(2 ** (-(lowest - 1) / 4), 1 / total, rel_tol=0.1)


def test_scores_do_not_depend_on_the_names_of_words(spark):
    names = [f"w{i}" for i in range(3000)]
    slots = (language_model.mixed(language_model.tokens(pa.array([" ".join(names)]))[0][:-1]) >> np.uint64(48)).tolist()
    one, other = next((names[slots.index(slot)], names[i]) for i, slot in enumerate(slots) if slots.index(slot) < i)

    def score(second):
        texts = [f"{one} x{i % 3} {second} y{i % 7} z" for i in range(60)] + [f"{one} x1 z {second} y2"]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return score_texts(docs, F.col("doc_id") < 60).filter("held_out").first().score

    assert math.isclose(score(other), score("another"), rel_tol=1e-9)
