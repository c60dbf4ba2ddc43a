"""Approximate nearest neighbours with a forest of sorted hash strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bunseki.functions.columns import c
from bunseki.llm.common import checkpoint
from bunseki.plans.common import table

BITS = 32
QUERIES_PER_TASK = 2_000


def _pack(vectors: DataFrame, prefix: str = "") -> DataFrame:
    """Blocks of up to one Arrow batch of (id, level, vector) rows: ids, levels and a matrix of doubles."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("id").to_numpy()
                rows = batch.column("vector").flatten().to_numpy()
                columns = [ids.tobytes(), batch.column("level").to_numpy().tobytes(), rows.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in columns], names)

    names = [prefix + n for n in ("ids", "levels", "vectors")]
    return vectors.mapInArrow(packed, ", ".join(f"{n} binary" for n in names))


class Forest:
    """Sorted hash strings of one block of vectors, one array per tree.

    A string has one bit for the side of each of ``BITS`` random hyperplanes through
    ``middle``; two vectors match at level x if their first x bits agree.
    """

    def __init__(self, vectors: np.ndarray, middle: np.ndarray, trees: int):
        self.middle, self.trees = middle, trees
        hashes = self.hash(vectors)
        self.order = np.argsort(hashes, axis=0)
        self.sorted = np.take_along_axis(hashes, self.order, axis=0)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        planes = np.random.default_rng(17).normal(size=(vectors.shape[1], self.trees, BITS))
        place = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([((vectors - self.middle) @ planes[:, t] > 0) @ place for t in range(self.trees)], axis=1)

    def ranges(self, hashes: np.ndarray, tree: int, level: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Where in a tree's array the strings lie that match each query up to ``level``."""
        rest = (np.int64(1) << (BITS - np.asarray(level, np.int64))) - 1
        return (np.searchsorted(self.sorted[:, tree], hashes[:, tree] & ~rest, "left"),
                np.searchsorted(self.sorted[:, tree], hashes[:, tree] | rest, "right"))

    def matches(self, hashes: np.ndarray) -> np.ndarray:
        """Number of matches of each query at each level, over all trees."""
        out = np.zeros((len(hashes), BITS + 1), np.int64)
        for level in range(BITS + 1):
            for tree in range(self.trees):
                low, high = self.ranges(hashes, tree, level)
                out[:, level] += high - low
        return out


def _closest(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors by exact distance, ties to the smaller id."""
    if len(ids) > k:
        rough = (vectors * vectors).sum(axis=1) - 2 * (vectors @ query)
        near = rough <= np.partition(rough, k - 1)[k - 1] + 1e-9 * (1 + np.abs(rough).max() + query @ query)
        ids, vectors = ids[near], vectors[near]
    distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    best = np.lexsort((ids, distance))[:k]
    return ids[best], distance[best]


def nearest(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            trees: int = 96, share: float = 0.5) -> DataFrame:
    """The ``k`` rows found nearest to each row where ``queries`` is true: (query_id, rank, id_col, score).

    Each block of rows keeps ``trees`` sorted arrays of hash strings. A query first
    counts its matches at every prefix length in all arrays of all blocks. It then
    ascends in all trees at once from the longest prefix to the first at which all
    trees together have ``share`` times as many matches as there are rows. A row often matches
    in several trees, so this is about four tenths of the rows by default, and more trees find more
    neighbours among as many. There are always enough matches for ``k`` rows besides the query. All rows
    matched are compared by exact Euclidean distance in double precision; ties
    go to the smaller id. A row never finds its own id. Null or zero vectors, vectors with null or non-finite components, vectors of another
    length than most, and rows with a null id take no part.
    """
    rows = vectors.select(c(id_col).cast("long").alias("id"), c(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks"))
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.filter(F.col("id").isNotNull() & F.forall("vector", good) & F.exists("vector", lambda x: x != 0))
    sizes = (rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"))
             .orderBy(F.desc("n"), "dims").first())
    dims, total, asking = sizes or (1, 0, 0)
    rows = rows.filter(F.size("vector") == dims)
    middle = np.array(rows.select([F.avg(F.col("vector")[i]) for i in range(dims)]).first() if total else [0.0], float)
    asked = rows.filter("asks").select("id", F.lit(0).alias("level"), "vector").coalesce(1 + asking // QUERIES_PER_TASK)
    blocks = _pack(rows.select("id", F.lit(0).alias("level"), "vector"))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """(ids, vectors, forest, query ids, query vectors, remaining columns) of each pair of blocks."""
        last = None
        for batch in batches:
            for row in batch.to_pylist():
                if last != row["ids"]:
                    last, ids = row["ids"], np.frombuffer(row["ids"], np.int64)
                    matrix = np.frombuffer(row["vectors"]).reshape(-1, dims)
                    forest = Forest(matrix, middle, trees)
                yield ids, matrix, forest, np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["q_vectors"]).reshape(-1, dims), row

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, forest, q_ids, wanted, _ in opened(batches):
            found = forest.matches(forest.hash(wanted))
            yield pa.RecordBatch.from_arrays([pa.array(q_ids), *map(pa.array, found.T)], ["query_id", *[f"m{x}" for x in range(BITS + 1)]])

    levels = [f"m{x}" for x in range(BITS + 1)]
    matched = blocks.crossJoin(_pack(asked, "q_")).mapInArrow(counted, "query_id long, " + ", ".join(f"{m} long" for m in levels))
    enough = F.lit(max(trees * (k + 1), int(share * total)))
    stop = F.greatest(F.lit(0), *[F.when(F.col(m) >= enough, x) for x, m in enumerate(levels)])
    stops = checkpoint(matched.groupBy("query_id").agg(*[F.sum(m).alias(m) for m in levels]).select("query_id", stop.alias("level")))
    levelled = asked.join(stops, F.col("id") == F.col("query_id")).select("id", stops["level"], "vector")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix, forest, q_ids, wanted, row in opened(batches):
            level, hashes = np.frombuffer(row["q_levels"], np.int32), forest.hash(wanted)
            ranges = [forest.ranges(hashes, t, level) for t in range(trees)]
            out = [[], [], []]
            for i, query in enumerate(q_ids):
                hit = np.zeros(len(ids), bool)
                for t, (low, high) in enumerate(ranges):
                    hit[forest.order[low[i]:high[i], t]] = True
                hit &= ids != query
                near, distance = _closest(ids[hit], matrix[hit], wanted[i], k)
                for column, values in zip(out, ([query] * len(near), near, distance)):
                    column.extend(values)
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())],
                                             ["query_id", "id", "score"])

    found = blocks.crossJoin(_pack(levelled, "q_")).mapInArrow(searched, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows found for every hundredth row of the embeddings."""
    found = nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", "vec_id", "score")
