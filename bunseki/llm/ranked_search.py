"""The best documents for each of a set of questions, by weighted terms, grouping documents by the terms they hold."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bunseki.llm.common import CHUNK_BYTES, RangeHash, id_and_text, row_slices, spaced_buffer
from bunseki.plans.common import table

CELLS = 4_000_000
SLICES = 128
NO_ID = 2 ** 63 - 1

# Digits, letters and every byte of a character beyond ASCII belong to terms; A-Z count as a-z.
IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 * (65 <= b <= 90) for b in range(256)], np.uint8)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every term of all texts, in order."""
    data, ends = spaced_buffer(texts)
    edges = np.flatnonzero(np.diff(IN_TERM[data], prepend=False))
    starts, stops = edges[::2], edges[1::2]
    return np.searchsorted(ends, starts), RangeHash(LOWER[data])(starts, stops)


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in one piece, but a very long one that stands alone piece by piece, cut at blanks."""
    if len(texts) != 1 or pc.binary_length(texts)[0].as_py() <= CHUNK_BYTES:
        yield texts
        return
    data, start = texts[0].as_py().encode(), 0
    while start < len(data):
        end = len(data)
        if end - start > CHUNK_BYTES:
            cut = data.rfind(b" ", start + 1, start + CHUNK_BYTES)
            cut = cut if cut > 0 else data.find(b" ", start + CHUNK_BYTES)
            end = cut if cut > 0 else end
        yield pa.array([data[start:end]], pa.binary())
        start = end


def _blocks(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(ids, number of terms, occurrences by vocabulary term and document) of blocks of documents."""
    most = max(1, CELLS // max(1, len(vocabulary)))
    for batch in batches:
        for first in range(0, batch.num_rows, most):
            for part in row_slices(batch.slice(first, most)):
                sizes, counts = np.zeros(part.num_rows, np.int64), np.zeros(len(vocabulary) * part.num_rows, np.int64)
                for texts in _pieces(part.column("text")):
                    row, code = terms(texts)
                    sizes += np.bincount(row, minlength=part.num_rows)
                    place = np.minimum(np.searchsorted(vocabulary, code), len(vocabulary) - 1)
                    known = vocabulary[place] == code
                    counts += np.bincount(place[known] * part.num_rows + row[known], minlength=len(counts))
                yield part.column("id"), sizes, counts.reshape(len(vocabulary), -1)


class Best:
    """The ``k`` best (score, id) so far: highest score first, equal scores by smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A score below this one can't enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def search_block(best: Best, ids: np.ndarray, impact: np.ndarray, weights: np.ndarray) -> int:
    """Enter a block's best documents for one question and return how many were scored.

    ``impact`` holds what each term (row) is worth in each document (column), 0 where it
    is absent. Documents are grouped by the mask of the terms present. A group's
    highest possible score adds up the highest impacts of its terms in the block. Groups
    are scored from the highest possible score down, until no further one can enter.
    """
    present = impact > 0
    group = np.zeros(len(ids), np.int64)
    bits = np.packbits(present, axis=0)
    for row in range(0, len(bits), 4):
        chunk = np.zeros((4, len(ids)), np.uint8)
        chunk[:len(bits) - row] = bits[row:row + 4]
        word = np.ascontiguousarray(chunk.T).view(np.uint32)[:, 0]
        _, first, group = np.unique(group << 32 | word, return_index=True, return_inverse=True)
    ceilings = (weights * impact.max(axis=1)) @ present[:, first]
    order = np.argsort(-ceilings, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    documents = np.argsort(place[group], kind="stable")
    ceilings = ceilings[group[documents]]
    done, step = 0, best.k
    while done < len(documents) and ceilings[done] >= best.least:
        end = min(done + step, int(np.searchsorted(-ceilings, -best.least, "right")))
        some = documents[done:end]
        best.add((weights @ impact[:, some]).astype(np.int64), ids[some])
        done, step = end, 2 * step
    return done


def ranked(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text", items_at_once: int = 500) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: (item_id_col, rank, id_col, score).

    Terms are runs of ASCII letters and digits and of any characters beyond ASCII. A term
    is worth more the fewer documents hold it, and the more often it stands in a document, with
    falling gains and less in longer documents. Scores are whole numbers. Equal scores go
    to the smaller id. Items share a pass over the documents, ``items_at_once`` at a time; only
    their terms and document counts are sent to tasks, and a task returns ``k`` documents an item.

    Null and empty texts have no terms: such documents are never found and such items
    find nothing. Rows that repeat an item's id add their terms to it. Each row of a
    repeated document is ranked by itself; documents without an id come last among equal
    scores. An empty table on either side gives an empty result. Ids of documents are whole numbers.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    asked = id_and_text(items, item_id_col, item_text_col).distinct()
    parts = max(1, math.ceil(asked.count() / items_at_once))
    found = [_ranked_part(rows, asked.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == p), k) for p in range(parts)]
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0].select(F.col("item").alias(item_id_col), "rank", F.col("id").alias(id_col), "score")


def _ranked_part(rows: DataFrame, items: DataFrame, k: int) -> DataFrame:
    texts: dict = {}
    for r in items.collect():
        texts.setdefault(r.id, []).append(r.text)
    owner, code = terms(pa.array([" ".join(t) for t in texts.values()], pa.string()))
    vocabulary = np.unique(code)
    wanted = [np.searchsorted(vocabulary, np.unique(code[owner == i])) for i in range(len(texts))]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, holding, length = 0, np.zeros(len(vocabulary), np.int64), 0
        for _, sizes, counts in _blocks(batches, vocabulary):
            total, length, holding = total + int((sizes > 0).sum()), length + int(sizes.sum()), holding + (counts > 0).sum(axis=1)
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *seen], pa.int64()), pa.array([length, total, *holding[seen]], pa.int64())], ["term", "n"])

    stats = {} if not len(vocabulary) else {r.term: r.n for r in rows.mapInArrow(counted, "term long, n long")
                                            .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    total, length = stats.get(-1, 0), stats.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * stats.get(t, 0) + 1))) for t in range(len(vocabulary))], float)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in wanted]
        for ids, sizes, counts in _blocks(batches, vocabulary) if length else ():
            ids = pc.fill_null(ids, NO_ID).to_numpy(zero_copy_only=False)
            scale = np.array([20 * (50 + 50 * int(n) * total // length) for n in sizes])
            term, doc = np.nonzero(counts)
            often, impact = counts[term, doc], np.zeros(counts.shape)
            impact[term, doc] = 1_000_000_000 * often // (1000 * often + scale[doc])
            for i, own in enumerate(wanted):
                if len(own):
                    search_block(best[i], ids, impact[own], weights[own])
        task = TaskContext.get().partitionId() % SLICES
        item = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        columns = [item, np.concatenate([b.ids for b in best] or [item]), np.concatenate([b.scores for b in best] or [item])]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.full(len(item), task))], ["i", "id", "score", "slice"])

    found = rows.mapInArrow(searched, "i long, id long, score long, slice long")
    order = [F.desc("score"), F.asc("id")]
    for group in (["i", "slice"], ["i"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= k)
    names = rows.sparkSession.createDataFrame(list(enumerate(texts)), f"i long, item {items.schema['id'].dataType.simpleString()}")
    return found.join(F.broadcast(names), "i").select("item", "rank", F.expr(f"nullif(id, {NO_ID})").alias("id"), "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 highest-scoring documents of each benchmark item."""
    return ranked(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
