"""Fixed-length token sequences filled from source queues by deficit round-robin."""

from __future__ import annotations

import json
import math
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bunseki.functions.columns import c, q
from bunseki.llm.common import row_slices
from bunseki.plans.common import materialize, table

END_ID = 1
WORDS_KEPT = 400_000
ROWS_PER_BUCKET = 50_000


class WordEncoder(dict):
    """Token ids of whole texts for a tokenizer file whose tokens never span white space.

    Ids equal those of the ``tokenizers`` library, which turns the special strings of the
    tokenizer into their own ids, wherever they stand. Each distinct word is encoded once and remembered, up to
    ``WORDS_KEPT`` words. Words of Latin letters go through ``tiktoken`` with the
    same merges, the mark for a word's end being a blank; all others go through
    the library itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = {t["id"] for t in spec["added_tokens"]}
        # The tokenizer finds special strings before words, and takes four marks for text that str.split takes for white space.
        self.whole = [*(t["content"] for t in spec["added_tokens"]), *"\x1c\x1d\x1e\x1f"]
        # The printable stand-ins of byte-level vocabularies: visible bytes stand for themselves, others follow from 256.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if rank not in special:
                word = token.removesuffix("</w>") or token
                ranks[bytes(byte[x] for x in word) + b" " * (word != token)] = rank
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if max(word) < "ƀ" and min(word) > "\x1f":
            text = unicodedata.normalize("NFC", word).lower()
            ids = self.merges.encode_ordinary(" ".join(self.pieces.findall(text)) + " ")
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = struct.pack(f"<{len(ids)}H", *ids)
        return found

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian 16-bit numbers."""
        if any(mark in text for mark in self.whole):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()
        if len(self) > WORDS_KEPT:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


def tokenize(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """(row, id, source, n, ids): the ids of each whole text and then the end id, as 16-bit numbers; ``row`` is unique."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = WordEncoder(tokenizer), np.array([END_ID], "<u2").tobytes()
        for whole in batches:
            for batch in row_slices(whole):
                ids = [encode(t) + end for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("id"), batch.column("source"),
                     pa.array([len(i) // 2 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["row", "id", "source", "n", "ids"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), c(id_col).alias("id"),
                       F.coalesce(c(source_col).cast("string"), F.lit("")).alias("source"),
                       F.coalesce(c(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(encoded, f"row long, id {rows.schema['id'].dataType.simpleString()}, source string, n long, ids binary")


def schedule(sizes: DataFrame, window: int, shares: dict[str, float] | None = None) -> DataFrame:
    """Position of every document in one global token stream, mixed by deficit round-robin.

    ``sizes`` has (row, source, n). In each round a source earns its share of
    ``window`` tokens and sends the documents at the head of its queue that its
    credit covers; what it could not spend is carried to the next round. A document
    that ends at token e of its queue therefore leaves in round ceil(e / earned per
    round), so rounds need no loop: two running sums give the order. Both are taken
    within hashed buckets and shifted by the buckets' totals, so neither a large
    source nor the whole stream is sorted in one task. ``shares`` default to the
    sources' own shares of all tokens; sources without a share
    follow in rounds of their own.
    """
    buckets = max(1, math.ceil(sizes.count() / ROWS_PER_BUCKET))
    queued = sizes.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    totals = queued.groupBy("source", "bucket").agg(F.sum("n").alias("held"))
    per_source = Window.partitionBy("source")
    totals = totals.select("source", "bucket", F.sum("held").over(per_source).alias("tokens"),
                           (F.sum("held").over(per_source.orderBy("bucket")) - F.col("held")).alias("before"))
    everything = sizes.agg(F.sum("n")).first()[0] or 1
    if shares is None:
        earned = F.col("tokens") * F.lit(window / everything)
    else:
        weights = F.create_map(*[F.lit(x) for s, w in shares.items() for x in (s, window * w / sum(shares.values()))])
        earned = F.coalesce(F.try_element_at(weights, F.col("source")), F.lit(0.0))
    queue = Window.partitionBy("source", "bucket").orderBy("row")
    sent = (queued.join(totals, ["source", "bucket"]).withColumn("end", F.col("before") + F.sum("n").over(queue))
            .withColumns({"round": F.when(earned > 0, F.ceil(F.col("end") / earned)), "late": F.ceil(F.col("end") / window)}))
    last, late = (x or 0 for x in sent.agg(F.max("round"), F.max(F.when(F.col("round").isNull(), F.col("late")))).first())
    sent = sent.withColumn("round", F.coalesce("round", F.col("late") + last))
    sent = sent.withColumn("span", F.floor(F.col("round") * F.lit(buckets / (last + late + 1))))
    spans = sent.groupBy("span").agg(F.sum("n").alias("held"))
    spans = spans.select("span", (F.sum("held").over(Window.orderBy("span")) - F.col("held")).alias("earlier"))
    order = Window.partitionBy("span").orderBy("round", "source", "end")
    return sent.join(spans, "span").select("row", (F.col("earlier") + F.sum("n").over(order) - F.col("n")).alias("position"))


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", shares: dict[str, float] | None = None) -> DataFrame:
    """Sequences of ``length`` tokens that each hold the sources in their target proportions.

    Returns one row per piece: (id_col, start, length, doc_tokens, sequence_id,
    offset, ids), ids being little-endian 32-bit numbers. A document is its token
    ids and an end id; it is cut only where a sequence ends, so all sequences but the
    last are full. Null text counts as empty and null source as its own source "";
    repeated rows are packed each. Token ids are written once to the shared folder.
    """
    tokens = materialize(tokenize(docs, tokenizer, id_col, text_col, source_col), "packing")
    placed = tokens.join(schedule(tokens.select("row", "source", "n"), length, shares), "row").select("id", "n", "position", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for whole in batches:
            for batch in row_slices(whole, "ids"):
                rows = [(i, max(0, s * length - at), min(n, (s + 1) * length - at), n, s, at, k)
                        for k, (i, n, at) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("id", "n", "position"))))
                        for s in range(at // length, (at + n - 1) // length + 1)]
                ids = [np.frombuffer(x.as_buffer(), "<u2") for x in batch.column("ids")]
                columns = [[r[0] for r in rows], [r[1] for r in rows], [r[2] - r[1] for r in rows], [r[3] for r in rows],
                           [r[4] for r in rows], [r[5] + r[1] - r[4] * length for r in rows],
                           [ids[r[6]][r[1]:r[2]].astype("<u4").tobytes() for r in rows]]
                kinds = [batch.column("id").type, *[pa.int64()] * 5, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds)], names)

    return placed.mapInArrow(cut, f"{q(id_col)} {placed.schema['id'].dataType.simpleString()}, start long, length long, "
                             "doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    pieces = pack(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
