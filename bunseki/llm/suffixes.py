"""Removal of long byte strings that occur more than once, with a sorted array of candidate suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bunseki.functions.columns import c, q
from bunseki.llm.common import RangeHash
from bunseki.plans.common import table

LEAD = 64
LONGEST_RUN = 256


def _runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring suffixes that share an anchor: (at, n, anchor, lead, whole, twice).

    The anchor of the string of ``length`` bytes at p is its piece of ``LEAD`` bytes
    with the smallest hash, so equal strings have equal anchors. A stretch has ``n``
    suffixes from ``at`` on; ``anchor`` is the place, ``lead`` the hash of the anchor and
    ``whole`` that of all bytes the strings of the stretch cover; ``twice`` tells that
    the anchor stands there more than once, so that the stretch may repeat itself.
    """
    data = np.frombuffer(text, np.uint8)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 6
    hashed, places = RangeHash(data), np.arange(len(data) - LEAD + 1)
    keys = hashed(places, places + LEAD)
    # The low bits name the place, so one running minimum finds value and place. It is taken in blocks of one window's width.
    marked, width = (keys & ~np.uint64(0xFFFFF)) | (places & 0xFFFFF).astype(np.uint64), length - LEAD + 1
    blocks = np.append(marked, np.full(-len(marked) % width, 2 ** 64 - 1, np.uint64)).reshape(-1, width)
    left, right = np.minimum.accumulate(blocks, axis=1).ravel(), np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    suffixes = len(data) - length + 1
    lowest = np.minimum(right[:suffixes], left[width - 1:width - 1 + suffixes])
    at = np.flatnonzero(np.diff(lowest >> np.uint64(20), prepend=np.uint64(2 ** 64 - 1)))
    n = np.diff(at, append=suffixes)
    if n.max() > LONGEST_RUN:
        cuts = -(-n // LONGEST_RUN)
        inner = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        at = np.repeat(at, cuts) + inner * LONGEST_RUN
        n = np.diff(at, append=suffixes)
    anchor = at + (((lowest[at] & np.uint64(0xFFFFF)).astype(np.int64) - at) & 0xFFFFF)
    moves = np.cumsum(np.diff(lowest, prepend=lowest[0]) != 0)
    return at, n, anchor, keys[anchor].view(np.int64), hashed(at, at + n - 1 + length).view(np.int64), moves[at + n - 1] > moves[at]


def repeated_suffixes(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at each place of ``at`` also stand at another place of ``at``.

    Multikey quicksort with letters of eight bytes: suffixes are sorted by one letter
    within groups of equal beginnings, and those left alone in their group drop out.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    order, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        letters = np.zeros(len(order), np.uint64)
        for i in range(8):
            letters = (letters << np.uint64(8)) | padded[at[order] + depth + i]
        sort = np.lexsort((letters, group))
        order, group, letters = order[sort], group[sort], letters[sort]
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (letters[1:] != letters[:-1]) | (group[1:] != group[:-1])
        shared = ~(new[:-1] & new[1:])
        group, order = np.cumsum(new[:-1])[shared], order[shared]
    out = np.zeros(len(at), bool)
    out[order] = True
    return out


def _cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the union of the spans, and the number of gaps this leaves."""
    kept, done, gaps = [], 0, 0
    for start, end in sorted(spans):
        if start > done or not gaps:
            kept.append(text[done:start])
            gaps += 1
        done = max(done, end)
    return b"".join([*kept, text[done:]]), gaps


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes covered by a string of ``length`` bytes that starts at two places or more.

    Returns (id_col, n_bytes, kept, n_spans), ``kept`` as bytes. Strings are compared
    within and across texts but never run over a text's end, and all are judged on the
    input. Suffixes are first told apart by hashed anchors: a stretch whose anchor is
    unique has no repeat, and one that recurs as a whole is repeated throughout. The
    suffixes of the remaining stretches are range-partitioned by their anchor's
    bytes, with splitters that Spark samples, and sorted in each partition. Equal
    anchors never lie on both sides of a splitter, so no comparison across it is
    left over. Null texts count as empty; equal rows count as different texts.
    """
    text = F.coalesce(c(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(c(id_col).alias("id"), text.alias("text")).withColumn("key", F.xxhash64("id", "text"))

    names = ["key", "at", "n", "anchor", "lead", "whole", "twice"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch.column("key").to_numpy(), [_runs(t.as_py(), length) for t in batch.column("text")]
            counts = np.array([len(f[0]) for f in found], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(keys, counts)), *[pa.array(np.concatenate(x)).cast(k) for x, k in zip(
                zip(*found), (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()))]], names)

    runs = rows.select("key", "text").mapInArrow(split, "key long, at int, n int, anchor int, lead long, whole long, twice boolean")
    lead, same = Window.partitionBy("lead"), Window.partitionBy("lead", "whole")
    runs = (runs.withColumns({"met": F.count("*").over(lead), "mixed": F.min("whole").over(lead) < F.max("whole").over(lead)})
            .filter("met > 1 or twice").withColumns({"again": F.count("*").over(same) > 1, "nth": F.row_number().over(same.orderBy("key", "at"))}))
    lists = runs.groupBy("key").agg(F.collect_set(F.when(F.col("again"), F.struct("at", (F.col("at") + F.col("n") + length - 1).alias("end")))).alias("spans"),
                                    F.collect_set(F.when((F.col("mixed") | F.col("twice")) & (F.col("nth") == 1), F.struct("at", "n", "anchor"))).alias("open"))
    # Both uses of this join read all its columns, so that Spark shuffles texts and lists once and reads them twice.
    known = rows.join(lists, "key", "left").select("key", "id", "text", "spans", "open")

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(key, r["at"], r["n"], text[r["anchor"]:r["anchor"] + LEAD], text[r["at"]:r["at"] + r["n"] - 1 + length])
                   for key, text, todo in zip(*(batch.column(x).to_pylist() for x in ("key", "text", "open"))) for r in todo or ()]
            yield pa.RecordBatch.from_pylist([dict(zip(OPEN.names, r)) for r in out], OPEN)

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in _with_end(batches):
            if batch is not None:
                waiting.append(batch)
                if batch.column("lead")[0] == batch.column("lead")[-1] == waiting[0].column("lead")[0]:
                    continue
            if not waiting:
                continue
            held = pa.Table.from_batches(waiting).combine_chunks()
            leads = held.column("lead").to_pylist()
            ready = len(leads) if batch is None else leads.index(leads[-1])
            waiting = held.slice(ready).to_batches()
            yield _spans(held.slice(0, ready), length)

    sorted_runs = known.mapInArrow(opened, "key long, at int, n int, lead binary, covered binary")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    more = (sorted_runs.repartitionByRange(parts, "lead").sortWithinPartitions("lead").mapInArrow(decided, "key long, at int, end int")
            .groupBy("key").agg(F.collect_set(F.struct("at", "end")).alias("more")))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            spans = [[(s["at"], s["end"]) for s in (a or []) + (b or [])] for a, b in zip(batch.column("spans").to_pylist(), batch.column("more").to_pylist())]
            kept, gaps = zip(*map(_cut, texts, spans)) if texts else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(map(len, texts), pa.int64()), pa.array(kept, pa.binary()), pa.array(gaps, pa.int64())],
                                             [id_col, "n_bytes", "kept", "n_spans"])

    return known.join(more, "key", "left").select("key", "id", "text", "spans", "open", "more").mapInArrow(
        cleaned, f"{q(id_col)} {rows.schema['id'].dataType.simpleString()}, n_bytes long, kept binary, n_spans long")


OPEN = pa.schema([("key", pa.int64()), ("at", pa.int32()), ("n", pa.int32()), ("lead", pa.binary()), ("covered", pa.binary())])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches that have rows, then None."""
    yield from (b for b in batches if b.num_rows)
    yield None


def _spans(runs: pa.Table, length: int) -> pa.RecordBatch:
    """Byte spans (key, at, end) of the repeated strings among all suffixes of the given stretches."""
    keys, at, n = (runs.column(x).to_numpy().astype(np.int64) for x in ("key", "at", "n"))
    covered = runs.column("covered").to_pylist()
    data = np.frombuffer(b"".join(covered), np.uint8)
    base = np.cumsum([0, *map(len, covered)])[:-1].astype(np.int64)
    run = np.repeat(np.arange(len(n)), n)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    hit = np.flatnonzero(repeated_suffixes(data, base[run] + nth, length))
    first = np.ones(len(hit), bool)
    first[1:] = (np.diff(hit) > 1) | (np.diff(run[hit]) > 0)
    starts, ends = hit[first], hit[np.append(first[1:], True)] if len(hit) else hit
    return pa.RecordBatch.from_arrays([pa.array(keys[run[starts]]), pa.array((at[run[starts]] + nth[starts]).astype(np.int32)),
                                       pa.array((at[run[ends]] + nth[ends] + length).astype(np.int32))], ["key", "at", "end"])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    left = remove_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
