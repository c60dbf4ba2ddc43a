"""Each stage on its own, with missing and repeated ids and with extra columns. Texts and personal data are made up."""

import os
import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, spans string, score double"
WORDS = "river stone garden window letter morning teacher bridge market forest silver engine".split()


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "web", t and len(t), f"extra {k}", 1.0) for k, (i, t) in enumerate(texts)], COLUMNS)


def kept(stage, docs, folder=""):
    out = stage(docs.sparkSession, docs, str(folder))
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text, r.spans) for r in out.collect()), key=str)


@pytest.fixture(scope="module")
def benchmark_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("benchmark")
    spark.createDataFrame([(1, "Where does the old river meet the stone bridge near the market?")], "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet"))
    return folder


def test_languages(spark):
    texts = [(i, prose(i)) for i in range(30)] + [(None, prose(50)), (1, prose(51)), (70, None), (71, "12 !?")]
    found = kept(pipeline.known_language, documents(spark, texts))
    assert [(i, t) for i, t, _ in found] == sorted(texts[:-2], key=str)


def test_one_of_each_group(spark):
    one, two, three = prose(1), prose(2), prose(3)
    # Id 4 belongs to two texts, one of them a copy; one row stands there twice; some rows have no id.
    texts = [(1, one), (4, one), (4, two), (5, two.upper()), (None, two), (None, three), (None, three), (6, prose(4)), (6, prose(4))]
    assert [(i, t) for i, t, _ in kept(pipeline.one_of_each, documents(spark, texts))] == sorted(
        [(1, one), (4, two), (None, three), (6, prose(4))], key=str)


def test_benchmark_questions(spark, benchmark_dir):
    leak = f"{prose(5)} Where does the old river meet the stone bridge near the market? {prose(6)}"
    texts = [(1, leak), (1, prose(7)), (None, leak), (None, prose(8)), (2, None)]
    assert [(i, t) for i, t, _ in kept(pipeline.without_benchmark, documents(spark, texts), benchmark_dir)] == sorted(
        [(1, prose(7)), (None, prose(8)), (2, None)], key=str)


def test_personal_data(spark):
    docs = documents(spark, [(1, "write to jo@mail.example.com now"), (1, "nothing"), (None, None)])
    assert kept(pipeline.redacted, docs) == sorted([(1, "write to [email] now", "extra 0"), (1, "nothing", "extra 1"), (None, "", "extra 2")], key=str)
    assert {r.n_chars for r in pipeline.redacted(spark, docs, "").collect()} == {20, 7, 0}


def test_whole_run(spark, benchmark_dir):
    texts = [(i, prose(i)) for i in range(40)] + [(100, prose(3)), (101, "12 34"), (102, None)]
    documents(spark, texts).write.parquet(str(benchmark_dir / "documents.parquet"))
    assert os.environ["TOKENIZER_DIR"]
    assert {r.doc_id for r in pipeline.run(spark, str(benchmark_dir)).collect()} == set(range(40))


def test_empty_table(spark, benchmark_dir):
    docs = documents(spark, [(1, "x")]).limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, str(benchmark_dir)).count() == 0
