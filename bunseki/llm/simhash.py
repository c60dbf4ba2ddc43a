"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunseki.llm.common import checkpoint, components, id_and_text
from bunseki.plans.common import table

SEED = 42


def fingerprint(text: bytes, words: int = 4) -> int:
    """SimHash of a UTF-8 text: majority of the bits of its word shingles' XXH64 values, as a signed 64-bit number.

    ASCII letters are lower-cased and words split at ASCII white space. A text of
    fewer words than a shingle is one shingle; a text without words gives zero.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    n = max(1, len(parts) - words + 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    ends = ends[min(words, len(parts)) - 1:].tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends)]), np.uint8)
    ones = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 8 << 16):
        ones += np.unpackbits(hashes[block:block + (8 << 16)].reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """(id, fp) for every row of ``docs``; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())], ["id", "fp"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which, for any ``radius`` differing bits, at least one avoids them all.

    Bit i gets a non-zero vector m(i) of radius + 1 binary digits; mask v keeps the
    bits with odd <m(i), v>. Any ``radius`` vectors leave a v orthogonal to all of
    them, so two fingerprints within the radius agree under that mask.
    """
    size = 2 ** (radius + 1)
    return [sum(1 << i for i in range(64) if ((1 + i % (size - 1)) & v).bit_count() % 2) for v in range(1, size)]


def _stars(fps: np.ndarray, ids: np.ndarray, bits: int) -> Iterator[tuple]:
    """Links that join each local component to its smallest id, found by searches from one member at a time."""
    rest = np.arange(len(fps))
    while len(rest) > 1:
        group, todo, rest = [rest[0]], [rest[0]], rest[1:]
        while todo and len(rest):
            near = np.bitwise_count(fps[rest] ^ fps[todo.pop()]) <= bits
            todo.extend(rest[near])
            group.extend(rest[near])
            rest = rest[~near]
        if len(group) > 1:
            low = ids[group].min()
            yield from ((i, low) for i in ids[group] if i != low)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Returns (id_col, fp, component_id): component_id is the smallest id reachable
    over fingerprints that differ in at most ``max_bits`` bits. Equal fingerprints
    form one class first, so a text copied a million times is one entry of the
    search. Classes meet in the tables of ``covering_masks``; a table's bucket is
    searched member by member and gives at most one link per class. Texts without
    words have fingerprint zero and are linked like any other. Repeated ids keep
    their rows; a null id is kept and never becomes a component's id unless alone.
    """
    prints = checkpoint(fingerprints(docs, id_col, text_col, words))
    classes = prints.groupBy("fp").agg(F.min("id").alias("rep"))
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(m - 2 ** 64 if m >> 63 else m)) for m in covering_masks(max_bits)])
    buckets = (classes.filter("rep is not null").select("fp", "rep", F.posexplode(keys).alias("mask", "key"))
               .groupBy("mask", "key").agg(F.collect_list("fp").alias("fps"), F.collect_list("rep").alias("reps"))
               .filter(F.size("fps") > 1).select("fps", "reps"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: set[tuple] = set()
            for fps, reps in zip(batch.column("fps"), batch.column("reps")):
                found.update(_stars(fps.values.to_numpy(), reps.values.to_numpy(zero_copy_only=False), max_bits))
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], ["a", "b"])

    id_type = prints.schema["id"].dataType.simpleString()
    kind = pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64()
    roots = components(buckets.mapInArrow(linked, f"a {id_type}, b {id_type}"))
    named = classes.join(roots, classes.rep == roots.node, "left").select("fp", F.coalesce("root", "rep").alias("component_id"))
    return prints.join(named, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest document id of its near-duplicate group."""
    found = near_duplicates(table(spark, data_dir, "documents"), words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
