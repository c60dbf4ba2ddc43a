"""Packed sequences hold every token once, in order, with sources in proportion."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bunseki.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER)


def test_word_encoder_equals_the_library(library):
    texts = ["", " ", "Hello, world's  état\n\tIt'S 12,345 cafés!!", "a\x1cb\x1fc\x85d　e", "ΣΑΣ 日本語 İstanbul 😀😀", "x\x00y",
             "<|endoftext|> a<|startoftext|>b", "x<|endoftext|><|endoftext|>é <|ENDOFTEXT|> <|end oftext|>", "don't'll''s 's", "Ünïcödé ﬁ ½ à", "́a ́"]
    encode = packing.WordEncoder(TOKENIZER)
    for text in texts + texts:
        assert np.frombuffer(encode(text), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_pieces_rebuild_every_document(spark, library):
    rows = [(i, "ab cde " * (i * 7 % 90), f"s{i % 7 % 3}", i) for i in range(300)]
    rows += [(300, None, None, 0), (300, None, None, 0), (301, "long text " * 9000, "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row long").repartition(5)
    got = packing.pack(docs, TOKENIZER, length=256).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length > 0
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for s, pieces in by_sequence.items():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at == 256 or s == max(by_sequence)
    for doc_id, text, *_ in rows:
        whole = sum((ids for _, ids in sorted(by_doc[doc_id])), [])
        want = library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert whole == (want * 2 if doc_id == 300 else want)


def test_sources_keep_their_shares_throughout(spark):
    sizes = spark.createDataFrame([(i, "big" if i % 4 else "small", 10 + i % 5) for i in range(4000)], "row long, source string, n long")
    for shares, want in ((None, 0.25), ({"big": 1.0, "small": 1.0}, 0.5)):
        placed = sizes.join(packing.schedule(sizes, 1000, shares), "row").orderBy("position").collect()
        at = 0
        for r in placed:
            assert r.position == at
            at += r.n
        small = sum(r.n for r in placed if r.source == "small" and r.position < 10_000)
        assert abs(small / 10_000 - want) < 0.02


def test_sources_without_a_share_come_last(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_BUCKET", 300)
    sizes = spark.createDataFrame([(i, ("a", "b", "other", "more")[i % 4], 10 + i % 5) for i in range(4000)], "row long, source string, n long")
    placed = sizes.join(packing.schedule(sizes, 1000, {"a": 3.0, "b": 1.0, "absent": 1.0}), "row").orderBy("position").collect()
    ends = [r.position + r.n for r in placed]
    assert [r.position for r in placed] == [0, *ends[:-1]]
    assert {r.source for r in placed[:2000]} == {"a", "b"} and {r.source for r in placed[2000:]} == {"other", "more"}


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string, source string"), TOKENIZER).count() == 0
