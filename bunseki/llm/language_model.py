"""Log probabilities of texts under a word model with deleted interpolation."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bunseki.functions.columns import c
from bunseki.llm.common import RangeHash, mixed, row_slices, spaced_buffer
from bunseki.plans.common import table

SLICE_BYTES, PART_BYTES, SAMPLE_BYTES = 8 << 20, 24 << 20, 4 << 20
BUCKETS = 32


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the tokens of all texts in order, and each text's number of tokens.

    ASCII letters are lower-cased, words lie between ASCII white space, and one end
    token, with hash 0, closes each text.
    """
    buf, ends_of_texts = spaced_buffer(texts)
    buf[(buf >= 65) & (buf <= 90)] += 32
    inside = np.concatenate([[False], (buf != 32) & ((buf < 9) | (buf > 13))])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    words = RangeHash(buf)(starts, ends) | np.uint64(1)
    counts = np.diff(np.searchsorted(starts, ends_of_texts), prepend=0)
    out = np.zeros(len(words) + len(counts), np.uint64)
    out[np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = words
    return out, counts + 1


def _before(words: np.ndarray) -> np.ndarray:
    """The token before each; an end token opens the next text."""
    return np.concatenate([np.zeros(1, np.uint64), words])[:len(words)]


def _pairs(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Keys of all tokens with the tokens before them."""
    return words ^ mixed(before + np.uint64(1))


def _place(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The task of each hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


@dataclass
class Frequent:
    """Words and pairs so frequent that one task could not hold them, as sorted keys.

    Their occurrences are spread over all tasks and their counts are summed apart.
    The lists come from a sample and decide only where an occurrence is counted.
    """

    words: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, parts: int) -> Frequent:
        words = tokens(texts)[0]

        def frequent(of: np.ndarray) -> np.ndarray:
            found, counts = np.unique(of, return_counts=True)
            return found[counts > max(20, len(of) / (8 * parts))]

        return cls(frequent(words), frequent(_pairs(words, _before(words))))

    def part(self, words: np.ndarray, pairs: np.ndarray, name: int, parts: int) -> np.ndarray:
        """The task of each occurrence: by word, by pair for a frequent word, in turn for a frequent pair."""
        by = mixed(np.where(np.isin(words, self.words), pairs, words) + np.uint64(1))
        spread = np.isin(pairs, self.pairs)
        by[spread] = mixed(np.arange(spread.sum(), dtype=np.uint64) // np.uint64(4096) + np.uint64(name))
        return _place(by, parts)

    def count(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Occurrences of each listed word, then of each listed pair."""
        return np.concatenate([np.bincount(np.searchsorted(listed, of[np.isin(of, listed)]), minlength=len(listed))
                               for listed, of in ((self.words, words), (self.pairs, pairs))]).astype(np.int64)


@dataclass
class Slice:
    """What one slice of documents has for one part: occurrences in document order, each with the token before it.

    ``docs`` are places within the slice, ``counts`` their numbers of occurrences here, ``learn``
    packed flags of all documents of the slice.
    """

    name: int
    learn: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    words: np.ndarray
    before: np.ndarray


def _deal(rows: DataFrame, parts: int, frequent: Frequent) -> RDD:
    """(part, fields of a Slice) for all token occurrences, dealt by word; (part, (name, ids, learn, lengths)) for each slice itself.

    The shuffled data serve three jobs, which an RDD's shuffle files allow without a second copy.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_slices(whole, size=SLICE_BYTES):
                words, lengths = tokens(batch.column("text"))
                before, name = _before(words), int(mixed(batch.column("row").to_numpy()[:1].astype(np.uint64))[0])
                part = frequent.part(words, _pairs(words, before), name, parts)
                doc = np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
                order = np.argsort(part, kind="stable")
                bounds = np.searchsorted(part[order], np.arange(parts + 1))
                learn = np.packbits(batch.column("learn").to_numpy(zero_copy_only=False).astype(bool))
                out = [(name % parts, pickle.dumps((name, batch.column("id").to_pylist(), learn, lengths)))]
                for p in np.flatnonzero(np.diff(bounds)):
                    here = order[bounds[p]:bounds[p + 1]]
                    first = np.flatnonzero(np.diff(doc[here], prepend=np.uint32(2 ** 32 - 1)))
                    out.append((int(p), pickle.dumps((name, learn, doc[here][first], np.diff(first, append=len(here)).astype(np.uint32),
                                                      words[here], before[here]))))
                parts_, packed = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(parts_, pa.int32()), pa.array(packed, pa.binary())], ["part", "packed"])

    packed = rows.mapInArrow(dealt, "part int, packed binary").rdd
    return packed.map(lambda r: (r.part, bytes(r.packed))).partitionBy(parts, int)


def _slices(items: Iterator[tuple[int, bytes]]) -> tuple[list[Slice], list[tuple]]:
    """The slices of one task, and what else it was dealt: descriptions of slices (4 fields), words with or without counts (2 fields)."""
    loaded = [pickle.loads(packed) for _, packed in items]
    return [Slice(*x) for x in loaded if len(x) == 6], [x for x in loaded if len(x) != 6]


def _learned(slices: list[Slice]) -> np.ndarray:
    """Whether each occurrence may be learned from."""
    return np.concatenate([np.zeros(0, bool), *[np.repeat(np.unpackbits(s.learn)[s.docs].astype(bool), s.counts) for s in slices]])


def _fixed_counts(items: Iterator[tuple[int, bytes]], frequent: Frequent) -> Iterator[np.ndarray]:
    """Training occurrences of all tokens, then of each frequent word and pair."""
    slices, _ = _slices(items)
    total = np.zeros(1 + len(frequent.words) + len(frequent.pairs), np.int64)
    for s in slices:
        learned = _learned([s])
        words, before = s.words[learned], s.before[learned]
        total += np.append(len(words), frequent.count(words, _pairs(words, before)))
    yield total


@dataclass
class Totals:
    """Counts that every task needs: of all tokens, and of what is frequent."""

    tokens: int
    frequent: Frequent
    words: np.ndarray
    pairs: np.ndarray


def _joined(slices: list[Slice], field: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *[getattr(s, field) for s in slices]])


def _asked(task: int, items: Iterator[tuple[int, bytes]], frequent: Frequent, parts: int) -> Iterator[tuple[int, bytes]]:
    """(part, (task, words)): the words that stand before those of one task, for the parts that count them."""
    words = np.setdiff1d(_joined(_slices(items)[0], "before"), frequent.words)
    place = _place(mixed(words + np.uint64(1)), parts)
    yield from ((int(p), pickle.dumps((task, words[place == p]))) for p in np.unique(place))


def _answered(items: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
    """(task, (words, counts)): training occurrences of the words each task asked for."""
    slices, others = _slices(items)
    words, at = np.unique(_joined(slices, "words"), return_inverse=True)
    counts = np.bincount(at, _learned(slices), minlength=len(words)).astype(np.int64)
    yield from ((x[0], pickle.dumps((x[1], counts[np.searchsorted(words, x[1])]))) for x in others if len(x) == 2)


def _with_contexts(dealt: RDD, frequent: Frequent, parts: int) -> RDD:
    """``dealt``, and for each part how often the words before its own occur.

    Every token of a text but the last has a successor, and the last opens the next text, so a
    context is as frequent as its word. Equally partitioned data are united without another shuffle.
    """
    asked = dealt.mapPartitionsWithIndex(lambda task, items: _asked(task, items, frequent, parts)).partitionBy(parts, int)
    return dealt.union(dealt.union(asked).mapPartitions(_answered).partitionBy(parts, int))


def _counts(slices: list[Slice], others: list[tuple], totals: Totals) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training counts of the context, the pair and the word of all occurrences."""
    words, before, learned = _joined(slices, "words"), _joined(slices, "before"), _learned(slices)

    def total(of: np.ndarray, frequent: np.ndarray, known: np.ndarray) -> np.ndarray:
        keys, at = np.unique(of, return_inverse=True)
        sums = np.bincount(at, learned, minlength=len(keys)).astype(np.int64)
        listed = np.isin(keys, frequent)
        sums[listed] = known[np.searchsorted(frequent, keys[listed])]
        return sums[at]

    known, counts = (np.concatenate(x) for x in zip((totals.frequent.words, totals.words), *[x for x in others if len(x) == 2]))
    order = np.argsort(known)
    contexts = counts[order][np.searchsorted(known[order], before)] if len(before) else np.zeros(0, np.int64)
    return (contexts, total(_pairs(words, before), totals.frequent.pairs, totals.pairs), total(words, totals.frequent.words, totals.words))


def _bucket(count: np.ndarray) -> np.ndarray:
    """Contexts by frequency: 0 for unseen ones, then one bucket per power of two."""
    return np.frexp(count.astype(float))[1].clip(0, BUCKETS - 1)


def bins(total: int) -> int:
    """Number of bins that reach down to one occurrence among ``total``."""
    return 2 + math.ceil(4 * math.log2(max(total, 1)))


def _bin(share: np.ndarray) -> np.ndarray:
    """0 for zero, then four bins per halving of a relative frequency."""
    with np.errstate(divide="ignore"):
        return np.where(share > 0, 1 + np.rint(-4 * np.log2(share)), 0).astype(np.int64)


def _held_out_counts(items: Iterator[tuple[int, bytes]], totals: Totals) -> Iterator[np.ndarray]:
    """Occurrences by context bucket, pair bin and word bin, each judged by the counts without itself; last, distinct words."""
    slices, others = _slices(items)
    contexts, pairs, words = _counts(slices, others, totals)
    learned = _learned(slices)
    seen = contexts[learned]
    pair = (pairs[learned] - 1) / np.maximum(seen - 1, 1)
    word = (words[learned] - 1) / max(1, totals.tokens - 1)
    n = bins(totals.tokens)
    cell = (_bucket(seen - 1) * n + _bin(pair)) * n + _bin(word)
    yield np.append(np.bincount(cell, minlength=BUCKETS * n * n), (1 / words[learned]).sum())


def mixture_weights(counts: np.ndarray, unknown: float, rounds: int = 60) -> np.ndarray:
    """Weights (pair, word, uniform) of each context bucket, by expectation-maximisation on held-out counts.

    ``counts`` is indexed by bucket, pair bin and word bin. An empty bucket keeps the weights of all contexts together.
    """
    n = np.arange(counts.shape[-1])
    value = np.where(n > 0, 2.0 ** (-(n - 1) / 4), 0)
    shares = np.stack(np.broadcast_arrays(value[:, None], value[None, :], unknown), axis=-1)
    weights = np.full((BUCKETS + 1, 3), 1 / 3)
    counts = np.concatenate([counts, counts.sum(axis=0, keepdims=True)]).astype(float)
    for _ in range(rounds):
        joint = shares * weights[:, None, None, :]
        got = (counts[..., None] * joint / joint.sum(axis=-1, keepdims=True)).sum(axis=(1, 2))
        weights = np.where(got.sum(axis=1, keepdims=True) > 0, (got + 1e-3) / (got + 1e-3).sum(axis=1, keepdims=True), 1 / 3)
    weights[:-1][counts[:-1].sum(axis=(1, 2)) == 0] = weights[-1]
    weights[0] = [0, weights[0, 1] / weights[0, 1:].sum(), weights[0, 2] / weights[0, 1:].sum()]
    return weights[:-1]


def _scored(items: Iterator[tuple[int, bytes]], totals: Totals, weights: np.ndarray, distinct: int) -> Iterator[tuple]:
    """(slice, its description) and (slice, sums per document) of what one task holds."""
    slices, others = _slices(items)
    yield from ((d[0], d[1:]) for d in others if len(d) == 4)
    seen, pairs, words = _counts(slices, others, totals)
    total = totals.tokens
    mix = weights[_bucket(seen)]
    values = np.empty((3, len(words)))
    values[0] = np.log10((words + 1) / (total + distinct + 1))
    values[1] = np.log10(mix[:, 0] * pairs / np.maximum(seen, 1) + mix[:, 1] * words / max(total, 1) + mix[:, 2] / (distinct + 1))
    values[2] = words > 0
    at = 0
    for s in slices:
        first = at + np.cumsum(s.counts, dtype=np.int64) - s.counts
        at += len(s.words)
        yield s.name, (s.docs, np.add.reduceat(values[:, :at], first, axis=1))


def _merged(parts: Iterable[tuple]) -> Iterator[tuple]:
    """Result rows of one slice."""
    parts = list(parts)
    ids, learn, lengths = next(p for p in parts if len(p) == 3)
    sums = np.zeros((3, len(ids)))
    for docs, values in (p for p in parts if len(p) == 2):
        sums[:, docs] += values
    base, score, known = sums.tolist()
    yield from zip(ids, (~np.unpackbits(learn)[:len(ids)].astype(bool)).tolist(), lengths.tolist(), map(int, known), base, score)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learned from the rows where ``learn`` is true.

    Returns (id_col, held_out, n_tokens, n_known, train_tokens, base_score, score).
    The model mixes the relative frequency of a word after its predecessor, its
    relative frequency, and one share for any word, and does so differently for
    contexts of different frequency. The weights come from expectation-maximisation
    on the training words, each judged by counts that leave it out. Words, pairs and
    contexts are counted exactly, the frequent ones spread over all tasks. base_score is add-one smoothing of single words. Null text counts as
    empty, a null ``learn`` as false, repeated rows are scored each; with no training
    rows every word gets the uniform share.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), c(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.coalesce(c(text_col).cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    sample = rows.select("text").sample(min(1.0, SAMPLE_BYTES / max(1, size)), seed=5).collect()
    frequent = Frequent.of(pa.array([r.text for r in sample], pa.string()), parts)
    dealt = _deal(rows, parts, frequent)
    fixed = dealt.mapPartitions(lambda items: _fixed_counts(items, frequent)).treeReduce(np.add)
    totals = Totals(int(fixed[0]), frequent, *np.split(fixed[1:], [len(frequent.words)]))
    dealt = _with_contexts(dealt, frequent, parts)
    held_out = dealt.mapPartitions(lambda items: _held_out_counts(items, totals)).treeReduce(np.add)
    distinct = round(held_out[-1])
    weights = mixture_weights(held_out[:-1].reshape(BUCKETS, bins(totals.tokens), -1), 1 / (distinct + 1))
    scored = dealt.mapPartitions(lambda items: _scored(items, totals, weights, distinct)).groupByKey().values().flatMap(_merged)
    kind = rows.schema["id"].dataType.simpleString()
    return spark.createDataFrame(scored, f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; every seventh, by a checksum of its id, is kept out of the training counts."""
    return score_texts(table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
