"""Segmentation and topics on made-up texts and on the sample reviews."""

import random
import re

import numpy as np
import pandas as pd

from bunseki.operators import text
from bunseki.plans import text as T


def test_longest_matches_equal_a_longest_first_pattern(spark):
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("あいう", k=rng.randrange(1, 6))) for _ in range(40)} | {"a.b", "\\E"})
    texts = ["".join(rng.choices([*"あいうえ", "a.b", "a", "\\E"], k=rng.randrange(0, 40))) for _ in range(500)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, body string")
    lexicon = spark.createDataFrame([(w,) for w in [*words, "", words[0]]], "surface string")
    pattern = re.compile("|".join(re.escape(w) for w in sorted(words, key=len, reverse=True)))
    got = {r.id: r.tokens for r in text.segmented(docs, "body", lexicon, ["id"]).collect()}
    assert got == {i: pattern.findall(t) for i, t in enumerate(texts) if t is not None}
    assert all(r.tokens == [] for r in text.segmented(docs, "body", lexicon.limit(0)).collect())


def test_large_lexicon(spark):
    lexicon = spark.range(300_000).selectExpr("concat('w', id, ';') AS surface", "concat('b', id % 7) AS base_form", "'名詞' AS pos")
    docs = spark.range(2000).selectExpr("id", "concat('xx w', id * 100, ';w', id, '; w', id) AS body")
    got = {r.base_form: r["count"] for r in text.lemma_frequency(docs, "body", lexicon).collect()}
    assert got == pd.Series([f"b{x % 7}" for i in range(2000) for x in (i * 100, i)]).value_counts().to_dict()


def test_topics_separate_two_vocabularies(spark):
    # Made-up texts: each draws its words from one of two groups; some have no word at all.
    rng, groups = random.Random(4), [["海", "船", "魚", "波"], ["森", "木", "鳥", "山"]]
    rows = [(i, rng.choices(groups[i % 2], k=12)) for i in range(300)] + [(1000, []), (1001, ["x"])]
    docs = spark.createDataFrame(rows, "id long, words array<string>")
    fit = text.lda(docs, "id", "words", n_topics=2, max_features=8, passes=20)
    topics = {r.topic: set() for r in text.lda_topics(fit, 4).collect()}
    for r in text.lda_topics(fit, 4).collect():
        topics[r.topic].add(r.term)
    assert sorted(map(sorted, topics.values())) == sorted(map(sorted, groups))
    mixtures = {r.id: r for r in text.document_topics(fit).collect()}
    assert len({mixtures[i].dominant_topic for i in range(0, 300, 2)}) == 1 and mixtures[0].dominant_topic != mixtures[1].dominant_topic
    assert all(np.isclose(sum(m.mixture), 1) for i, m in mixtures.items() if i < 1000) and mixtures[1000].mixture is None
    assert {r.topic: (r.documents, r.share_pct) for r in text.topic_shares(text.document_topics(fit)).collect()} == {
        0: (150, 50.0), 1: (150, 50.0), None: (2, None)}


def test_report_of_dictionary_topics(spark, small_dir):
    got = T.review_topic_report(spark, small_dir).toPandas().sort_values("topic")
    lexicon = pd.read_parquet(f"{small_dir}/lexicon.parquet")
    content = lexicon[lexicon["pos"].isin(text.CONTENT)]
    pattern = re.compile("|".join(map(re.escape, sorted(lexicon["surface"], key=len, reverse=True))))
    reviews = pd.read_parquet(f"{small_dir}/review_texts.parquet")["text"].dropna()
    assert got["topic"].tolist() == [1, 2, 3, 4, 5]
    assert {t for terms in got["terms"] for t in terms.split(", ")} <= set(content["base_form"])
    assert got["reviews"].sum() == reviews.map(lambda t: not set(pattern.findall(t)).isdisjoint(content["surface"])).sum()
    assert np.isclose(got["share_pct"].sum(), 100) and got["mean_rating"].dropna().between(1, 5).all()
