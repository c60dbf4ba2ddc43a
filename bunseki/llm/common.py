"""Shared steps: texts as byte buffers, checkpoints, graph components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunseki.functions.columns import c
from bunseki.session import work_dir

CHUNK_BYTES = 4 << 20


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's shared checkpoint folder, without its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def id_and_text(df: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """Only the columns an operator reads, so that no other column can clash with its own names."""
    return df.select(c(id_col).alias("id"), F.coalesce(c(text_col).cast("string"), F.lit("")).alias("text"),
                     *[c(m) for m in more])


def row_slices(batch: pa.RecordBatch, column: str | int = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(first, last - first)
        first = last


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (with the end as last entry)."""
    flat = pa.concat_arrays([texts.cast(pa.large_binary())])
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    if data is None or not len(flat):
        return np.zeros(0, np.uint8), np.zeros(len(flat) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def spaced_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with one blank after each, so that no word runs on, and where each text's blank is."""
    data, offsets = text_buffer(texts)
    docs = np.arange(len(offsets) - 1)
    buf = np.full(len(data) + len(docs), 32, np.uint8)
    buf[np.arange(len(data)) + np.repeat(docs, np.diff(offsets))] = data
    return buf, offsets[1:] + docs


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class RangeHash:
    """Hashes of any ranges of a byte array, from running sums of coded bytes times powers of an odd number."""

    CODES = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64)
    BASE = 0x9E3779B97F4A7C15

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.CODES[data] * self._powers(self.BASE, len(data)), out=self.sums[1:])
        self.back = self._powers(pow(self.BASE, -1, 2 ** 64), len(data) + 1)

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        return np.multiply.accumulate(out)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def components(links: DataFrame) -> DataFrame:
    """Connected components: one row (node, root) for each node of ``links`` (a, b), root being its smallest node.

    Alternates large-star and small-star steps, each a grouped minimum and a
    join, until the links no longer change. Every step replaces links by as many
    or fewer, so memory follows the number of links and no component is ever
    gathered in one place. Null ends and self links are dropped.
    """
    edges = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .filter("a > b").distinct())
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = (both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = checkpoint(large.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("e")).select("e.a", "e.b").filter("a > b").distinct())
        now = _fingerprint(edges)
        if now == state:
            break
        state = now
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(tops)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("b", "a"))).first())
