"""Languages of texts, word by word, with a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bunseki.functions.columns import c
from bunseki.llm.common import RangeHash, row_slices, spaced_buffer
from bunseki.plans.common import table

SLOTS = 1 << 18
UNKNOWN = "und"
FEATURE_BYTES, SCORED_BYTES = 2 << 20, 6 << 20


@dataclass
class Words:
    """Hashed features of all words of some texts: one per letter (the letter with its neighbours) and three per word."""

    letters: np.ndarray
    first: np.ndarray
    whole: np.ndarray
    counts: np.ndarray


def features(texts: pa.Array) -> Words:
    """Runs of letters (a-z and all bytes above 127, lower-cased) and their affix, n-gram and lexicon features."""
    buf, text_ends = spaced_buffer(pc.utf8_lower(texts))
    letter = ((buf >= 97) & (buf <= 122)) | (buf >= 128)
    buf = np.where(letter, buf, np.uint8(32))
    edges = np.flatnonzero(np.diff(letter, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    wide = np.concatenate([[32], buf, [32]]).astype(np.uint32)
    around = (((wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]) * np.uint32(2654435761)) >> np.uint32(14)
    hashed = RangeHash(buf)
    part = lambda a, b, kind: ((hashed(a, b) + np.uint64(kind * 0x9E3779B97F4A7C15 % 2 ** 64)) >> np.uint64(46)).astype(np.int64)
    whole = np.stack([part(starts, np.minimum(starts + 4, ends), 1), part(np.maximum(ends - 4, starts), ends, 2), part(starts, ends, 3)])
    at = np.cumsum(ends - starts) - (ends - starts)
    return Words(around[letter].astype(np.int64), at, whole, np.diff(np.searchsorted(starts, text_ends), prepend=0))


def emissions(words: Words, weights: np.ndarray) -> np.ndarray:
    """Score of each word for each language."""
    if not len(words.first):
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights[words.letters], words.first, axis=0) + weights[words.whole].sum(axis=0)


def posteriors(scores: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once: each word's language probabilities, and the expected moves.

    ``scores`` holds the words of all sequences in a row, ``counts`` the sequences'
    lengths, ``moves`` a positive weight for each pair of neighbouring languages.
    """
    potential = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    order = np.argsort(-counts, kind="stable")
    starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    out, expected = np.empty_like(potential), np.zeros_like(moves)
    now = np.ones((len(counts), moves.shape[0]))
    for t, k in enumerate(alive):
        here = starts[:k] + t
        now = (now[:k] @ moves if t else now[:k]) * potential[here]
        now /= now.sum(axis=1, keepdims=True)
        out[here] = now
    after = np.ones((len(counts), moves.shape[0]))
    for t in range(len(alive) - 1, -1, -1):
        k = alive[t]
        here = starts[:k] + t
        ahead = potential[here] * after[:k]
        both = out[here] * after[:k]
        out[here] = both / both.sum(axis=1, keepdims=True)
        if t:
            before = out[here - 1]
            expected += (before / ((before @ moves) * ahead).sum(axis=1, keepdims=True)).T @ ahead
            ahead = ahead @ moves.T
            after[:k] = ahead / ahead.sum(axis=1, keepdims=True)
    return out, expected * moves


def fit(texts: list[str], labels: np.ndarray, n_labels: int, rounds: int = 25, chains: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and moves that maximise the likelihood of the words' languages.

    The texts are laid end to end in a shuffled order and cut into ``chains``
    sequences, so changes of language are seen and their weight is learned too.
    """
    order = np.random.default_rng(3).permutation(len(texts))
    words = features(pa.array([texts[i] for i in order], pa.string()))
    truth = np.repeat(labels[order], words.counts)
    weights, moves = np.zeros((SLOTS, n_labels)), np.zeros((n_labels, n_labels))
    if not len(truth):
        return weights.astype(np.float32), np.exp(moves)
    counts = np.diff(np.linspace(0, len(truth), min(chains, len(truth)) + 1).astype(np.int64))
    inner = np.ones(len(truth), bool)
    inner[np.cumsum(counts) - counts] = False
    pairs = np.zeros_like(moves)
    np.add.at(pairs, (truth[np.flatnonzero(inner) - 1], truth[inner]), 1)
    speed, pace = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    lengths = np.diff(words.first, append=len(words.letters))
    for _ in range(rounds):
        found, expected = posteriors(emissions(words, weights), counts, np.exp(moves))
        missing = np.eye(n_labels)[truth] - found
        slope = np.empty_like(weights)
        for k in range(n_labels):
            slope[:, k] = np.bincount(words.letters, np.repeat(missing[:, k], lengths), SLOTS)
            for row in words.whole:
                slope[:, k] += np.bincount(row, missing[:, k], SLOTS)
        slope -= 0.1 * weights
        speed += slope ** 2
        weights += 0.3 * slope / np.sqrt(speed)
        change = pairs - expected - 0.1 * moves
        pace += change ** 2
        moves += 0.3 * change / np.sqrt(pace)
    return weights.astype(np.float32), np.exp(moves)


def training_sample(docs: DataFrame, learn: Column, text_col: str, label_col: str, per_label: int, longest: int) -> DataFrame:
    """About ``per_label`` labelled rows (text, label) of each language, at most twice that many in all, drawn by a hash of the text."""
    rows = docs.filter(learn).select(F.left(c(text_col).cast("string"), F.lit(longest)).alias("text"), c(label_col).cast("string").alias("label")).filter(
        F.col("label").isNotNull() & (F.col("text") != ""))
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_label / n))]) if sizes else F.create_map()
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.lit(1_000_003) * F.try_element_at(shares, F.col("label"))
    return rows.filter(drawn if sizes else F.lit(False)).limit(2 * per_label * max(1, len(sizes)))


def identify(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
             per_label: int = 300, longest: int = 50_000, keep: Sequence[str] = ()) -> DataFrame:
    """Most likely language of every whole text, and its mean probability over the text's words.

    Returns (id_col, *keep, lang_pred, score, clarity). Clarity is the mean of each word's own
    highest probability, which a text in several languages keeps high. The field is fitted on a sample of the rows
    where ``learn`` is true and a language is given: about ``per_label`` texts of
    each language, of which it sees at most ``longest`` characters. Prediction reads the whole text and nothing else.
    Null texts and texts without a letter get ``und``, score 0 and clarity 0, as does every
    text when no row has a language. Repeated rows are predicted each.
    """
    sample = training_sample(docs, learn, text_col, label_col, per_label, longest).collect()
    sample.sort(key=lambda r: (r.label, r.text))
    labels = sorted({r.label for r in sample})
    weights, moves = fit([r.text for r in sample], np.array([labels.index(r.label) for r in sample], np.int64), max(1, len(labels)))

    names = [id_col, *keep, *([] if text_col in keep else [text_col])]
    at = names.index(text_col)

    def rated(texts: pa.RecordBatch) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, probability and clarity of each text; only scores are kept for all texts at once, as features take far more room."""
        found, sure, clear = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        scores, counts = [], []
        for piece in row_slices(texts, size=FEATURE_BYTES):
            words = features(piece.column(0))
            scores.append(emissions(words, weights))
            counts.append(words.counts)
        counts = np.concatenate(counts)
        if counts.any():
            chances, _ = posteriors(np.concatenate(scores), counts, moves)
            some = np.flatnonzero(counts)
            first = (np.cumsum(counts) - counts)[some]
            mean = np.add.reduceat(chances, first, axis=0) / counts[some, None]
            best = np.add.reduceat(chances.max(axis=1), first) / counts[some]
            for i, k, p, b in zip(some.tolist(), mean.argmax(axis=1).tolist(), mean.max(axis=1).tolist(), best.tolist()):
                if any(map(str.isalpha, texts.column(0)[i].as_py())):
                    found[i], sure[i], clear[i] = labels[k], min(1.0, p), min(1.0, b)
        return found, sure, clear

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            texts = pa.record_batch([pc.fill_null(whole.column(at).cast(pa.string()), "")], ["text"])
            done = [rated(some) for some in row_slices(texts, size=SCORED_BYTES)] if labels else [
                ([UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts)))]
            found, sure, clear = zip(*done) if len(texts) else ((), (), ())
            yield pa.RecordBatch.from_arrays([*whole.columns[:1 + len(keep)], pa.array([x for f in found for x in f], pa.string()),
                                              *[pa.array(np.concatenate([np.zeros(0), *x])) for x in (sure, clear)]], out)

    # Columns travel under numbered names, so that none clashes with another.
    rows = docs.select(*[c(name).alias(f"c{i}") for i, name in enumerate(names)])
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:1 + len(keep)]]
    out = [*rows.columns[:1 + len(keep)], "lang_pred", "score", "clarity"]
    return rows.mapInArrow(predicted, ", ".join([*kinds, "lang_pred string", "score double", "clarity double"])).toDF(id_col, *keep, *out[-3:])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents; every fourth, by a checksum of its id, is kept out of the training sample."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
