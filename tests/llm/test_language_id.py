"""Language labels on held-out texts and on switches within a text. The languages are made up."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from bunseki.llm import language_id

SYLLABLES = {"aa": ["ka", "lo", "mi", "ta", "ré"], "bb": ["sch", "ung", "ber", "ö", "heit"], "cc": ["ing", "the", "ly", "wh", "ea"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, 1 + i % 60).title(), lang, i % 4 > 0, "x") for i in range(400) for lang in [rng.choice(list(SYLLABLES))]]
    odd = [(400, None, "aa", True, "x"), (401, "12 !? 、", "bb", True, "x"), (402, "", None, False, None), (403, text(rng, "bb", 40_000), None, None, "x"),
           (404, "Heit", None, None, None), (404, "Heit", None, None, None), (405, "😀 😀 😀 😀 😀", "aa", True, "x"), (406, "— – — – —", None, None, None),
           (407, "。 、 「 」 … 〜", None, None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, learn boolean, score string")
    got = {r.doc_id: r for r in language_id.identify(docs, F.col("learn"), per_label=60).collect()}
    right = [got[i].lang_pred == lang for i, _, lang, learn, _ in rows if not learn]
    assert np.mean(right) > 0.97
    assert [got[i].lang_pred for i in range(400, 408)] == ["und", "und", "und", "bb", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())
    unlabelled = language_id.identify(docs.filter("lang is null"), F.lit(True))
    assert {(r.lang_pred, r.score) for r in unlabelled.collect()} == {("und", 0.0)}
    assert language_id.identify(docs.limit(0), F.lit(True)).count() == 0


def test_language_known_only_from_long_texts(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, lang, 2000 if lang == "cc" else 30), lang) for i in range(60) for lang in [list(SYLLABLES)[i % 3]]]
    rows += [(100, text(rng, "cc", 30), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify(docs, F.lit(True), longest=300).collect()}
    assert got[100] == "cc"


def test_words_of_a_mixed_text_follow_the_switch():
    rng = random.Random(2)
    texts = [text(rng, lang, 50) for lang in SYLLABLES for _ in range(40)]
    weights, moves = language_id.fit(texts, np.repeat(np.arange(3), 40), 3)
    import pyarrow as pa
    words = language_id.features(pa.array([text(rng, "aa", 30) + " " + text(rng, "cc", 20)]))
    found, _ = language_id.posteriors(language_id.emissions(words, weights), words.counts, moves)
    assert found.argmax(axis=1).tolist() == [0] * 30 + [2] * 20
    assert moves.diagonal().min() > moves[~np.eye(3, dtype=bool)].max()


def test_posteriors_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    counts, moves = np.array([3, 0, 5, 1]), rng.random((2, 2)) + 0.1
    scores = rng.normal(size=(9, 2))
    found, expected = language_id.posteriors(scores, counts, moves)
    at, pairs = 0, np.zeros((2, 2))
    for n in counts:
        total, marginal, moved = 0, np.zeros((n, 2)), np.zeros((2, 2))
        for path in itertools.product(range(2), repeat=int(n)):
            weight = np.exp(sum(scores[at + i, k] for i, k in enumerate(path))) * np.prod([moves[a, b] for a, b in zip(path, path[1:])])
            total += weight
            for i, k in enumerate(path):
                marginal[i, k] += weight
            for a, b in zip(path, path[1:]):
                moved[a, b] += weight
        assert np.allclose(found[at:at + n], marginal / total, atol=1e-6)
        pairs += moved / total
        at += n
    assert np.allclose(expected, pairs, atol=1e-6)


def test_texts_in_several_languages_stay_in_the_corpus(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, lang, 30), lang) for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    mixed = " ".join(text(rng, lang, 40) for lang in SYLLABLES)
    docs = spark.createDataFrame([(i, t, lang, "x", len(t)) for i, t, lang in [*rows, (300, mixed, None), (301, "12 !?", None)]],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert 300 in kept and 301 not in kept
