"""Quality and toxicity of texts, learned from overlapping rules of thumb instead of clean labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunseki.functions.columns import c
from bunseki.llm.common import RangeHash, row_slices, spaced_buffer
from bunseki.plans.common import table

SLOTS = 1 << 18
SAMPLE_SLICE_BYTES = 1 << 20
# Common English insults, in two lists that vote apart.
MILD = ("stupid", "trash", "loser", "clown", "dumb", "ugly")
HARSH = ("idiot", "moron", "scum", "worthless", "pathetic", "disgusting", "bastard", "filth")
FALSE_ALARMS, TRUST, SILENT = 0.0005, 10, 0.05
CLEAR = 5
# Votes on junk: (statistic, junk from this share up, fine up to this share).
RULES = (("symbols", 0.05, 0.01), ("capitals", 0.3, 0.1), ("echoes", 0.2, 0.05), ("sameness", 0.7, 0.5))


def _word_hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(RangeHash(data)(np.array([0]), np.array([len(data)]))[0])


def describe(texts: pa.Array, features: bool = True) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Statistics of each text, and its hashed ``features`` as (document, slot) pairs without repeats.

    symbols: share of marks other than ``. , ' -``; capitals: of ASCII letters;
    echoes: of words equal to the one before; sameness: of words seen earlier in the
    text; mild and harsh: number of insults. Features are lower-cased words, their
    first five bytes, and the statistics in steps.
    """
    buf, text_ends = spaced_buffer(texts)
    first = np.concatenate([[0], text_ends[:-1] + 1]).astype(np.int64)
    docs = len(text_ends)
    per_text = lambda flags: np.add.reduceat(flags, first, dtype=np.int64) if docs else np.zeros(0, np.int64)
    low, high = (buf >= 97) & (buf <= 122), (buf >= 65) & (buf <= 90)
    symbol = (buf > 32) & (buf < 127) & ~low & ~high & ~((buf >= 48) & (buf <= 57)) & ~np.isin(buf, np.frombuffer(b".,'-", np.uint8))
    size, capitals, letters = np.maximum(text_ends - first, 1), per_text(high), per_text(low | high)
    stats = {"symbols": per_text(symbol) / size, "capitals": capitals / np.maximum(letters, 1)}

    buf, text_ends = spaced_buffer(pc.utf8_lower(texts))
    letter = ((buf >= 97) & (buf <= 122)) | (buf >= 128)
    edges = np.flatnonzero(np.diff(letter, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashed = RangeHash(buf)
    words = hashed(starts, ends)
    doc = np.searchsorted(text_ends, starts).astype(np.int64)
    count = np.maximum(np.bincount(doc, minlength=docs), 1)
    again = np.concatenate([[False], (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])])[:len(words)]
    stats["echoes"] = np.bincount(doc[again], minlength=docs) / count
    distinct = np.bincount(np.unique((doc << 40) | (words >> np.uint64(24)).astype(np.int64)) >> 40, minlength=docs)
    stats["sameness"] = np.where(count >= 100, 1 - distinct / count, 0)
    for name, listed in (("mild", MILD), ("harsh", HARSH)):
        stats[name] = np.bincount(doc[np.isin(words, np.array([_word_hash(w) for w in listed], np.uint64))], minlength=docs)
    if not features:
        return stats, doc[:0], doc[:0]
    stems = hashed(starts, np.minimum(starts + 5, ends)) * np.uint64(0x9E3779B97F4A7C15)
    slots = np.unique(np.concatenate([(doc << 18) | (h >> np.uint64(46)).astype(np.int64) for h in (words, stems)]))
    steps = [(np.arange(docs) << 18) | (i * 64 + np.minimum(stats[name] * 32, 63).astype(np.int64)) for i, (name, *_) in enumerate(RULES)]
    slots = np.concatenate([slots, *steps])
    return stats, slots >> 18, slots & (SLOTS - 1)


def votes(stats: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each rule's vote per text, on junk and on toxicity: 1 yes, -1 no, 0 no opinion."""
    junk = np.stack([np.where(stats[n] >= yes, 1, np.where(stats[n] <= no, -1, 0)) for n, yes, no in RULES], axis=1)
    return junk, np.stack([np.where(stats[n] > 0, 1, -1) for n in ("mild", "harsh")], axis=1)


def vote_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of a yes for each pattern of votes, without known answers.

    Expectation-maximisation estimates how often each labeller votes yes, no or
    nothing on true and on false cases, as if they erred independently. Each labeller
    knows one kind of case, and says yes only with good reason: the estimate starts
    from texts with any yes, holds false alarms near ``FALSE_ALARMS`` with ``TRUST``
    times the weight of the texts, and texts without any yes at ``SILENT`` or less.
    """
    limit = np.where((patterns == 1).any(axis=1), 1, SILENT)
    yes = limit * 0.95
    for _ in range(rounds):
        logs = []
        for weight in (yes * counts, (1 - yes) * counts):
            rates = np.stack([((patterns == v) * weight[:, None]).sum(axis=0) + 0.1 for v in (-1, 0, 1)])
            rates /= rates.sum(axis=0)
            if logs:
                rates[2] = (rates[2] + TRUST * FALSE_ALARMS) / (1 + TRUST)
                rates[:2] *= (1 - rates[2]) / rates[:2].sum(axis=0)
            logs.append(np.log(weight.sum() + 0.1) + np.log(np.take_along_axis(rates, patterns + 1, axis=0)).sum(axis=1))
        yes = np.minimum(limit, 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500))))
    return yes


def fit_scorer(doc: np.ndarray, slot: np.ndarray, target: np.ndarray, passes: int = 12, batch: int = 32, pace: float = 0.3) -> np.ndarray:
    """Weights of a logistic scorer over hashed features, the last one its constant; ``target`` are probabilities.

    Small batches of texts correct the weights in turn, each weight with a pace that
    falls as it is corrected. Only features whose mean target differs from that of all
    texts by ``CLEAR`` standard errors get a weight; the others would learn single texts by heart.
    """
    seen, mean = np.bincount(slot, minlength=SLOTS), target.mean() if len(target) else 0
    clear = np.abs(np.bincount(slot, target[doc], SLOTS) - seen * mean) > CLEAR * np.sqrt(seen * mean * (1 - mean)) + 1
    doc, slot = doc[clear[slot]], slot[clear[slot]]
    order = np.argsort(doc, kind="stable")
    slot = slot[order]
    first = np.searchsorted(doc[order], np.arange(len(target) + 1))
    weights, speed = np.zeros(SLOTS + 1), np.full(SLOTS + 1, 1e-4)
    for at in [a for _ in range(passes) for a in range(0, len(target), batch)]:
        goal = target[at:at + batch]
        here = np.repeat(np.arange(len(goal)), np.diff(first[at:at + len(goal) + 1]))
        used, place = np.unique(slot[first[at]:first[at + len(goal)]], return_inverse=True)
        error = goal - _logistic(np.bincount(here, weights[used][place], len(goal)) + weights[-1])
        used, slope = np.append(used, SLOTS), np.append(np.bincount(place, error[here], len(used)), error.sum())
        speed[used] += slope ** 2
        weights[used] += pace * slope / np.sqrt(speed[used])
    return weights


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def probability(doc: np.ndarray, slot: np.ndarray, docs: int, weights: np.ndarray) -> np.ndarray:
    return _logistic(np.bincount(doc, weights[slot], docs) + weights[-1])


def rate(docs: DataFrame, reviewed: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
         sample_rows: int = 6000) -> DataFrame:
    """Probability that each text is of good quality and that it is toxic: (id_col, quality, toxic, keep).

    Rules vote on every text; ``reviewed`` (id_col, toxic) adds people's votes where
    there are any. The votes of all texts, counted by pattern, give the labellers'
    accuracies and a probability for each text. A linear scorer over hashed words
    learns these probabilities on about ``sample_rows`` texts drawn by a hash of the
    id (among those people voted on, if any), and rates every whole text. ``keep`` is true for good texts that are not
    toxic. Null texts count as empty and repeated rows are rated each; an empty text
    is rated by its statistics alone.
    """
    rows = docs.select(c(id_col).alias("id"), F.coalesce(c(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_slices(whole):
                cast = votes(describe(batch.column("text"), features=False)[0])
                yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(v.tolist(), pa.list_(pa.int32())) for v in cast]],
                                                 ["id", "junk", "toxic"])

    cast = rows.mapInArrow(voted, f"id {kind}, junk array<int>, toxic array<int>")
    said = F.lit(0)
    if reviewed is not None:
        people = reviewed.groupBy(c(id_col).alias("id")).agg(F.max("toxic").alias("said"))
        cast = cast.join(people, "id", "left")
        said = F.when(F.col("said") > 0, 1).when(F.col("said") == 0, -1).otherwise(0)
    cast = cast.withColumn("toxic", F.concat("toxic", F.array(said)))
    patterns = cast.groupBy("junk", "toxic").count().collect()
    voters = sum(r["count"] for r in patterns if reviewed is None or r.toxic[-1])
    models = {}
    for name in ("junk", "toxic"):
        found = np.array([r[name] for r in patterns], np.int64).reshape(len(patterns), len(patterns[0][name]) if patterns else 0)
        chances = vote_model(found, np.array([r["count"] for r in patterns], float))
        models[name] = {tuple(p): v for p, v in zip(found.tolist(), chances.tolist())}

    drawn = rows if reviewed is None else rows.join(people, "id", "left_semi")
    drawn = drawn.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < F.lit(1_000_003 * min(1.0, sample_rows / max(voters, 1))))
    drawn = drawn if reviewed is None else drawn.join(people, "id", "left")
    sample = drawn.select("text", said.alias("said")).limit(2 * sample_rows).collect()
    pieces = row_slices(pa.record_batch([pa.array([r.text for r in sample], pa.string())], ["text"]), size=SAMPLE_SLICE_BYTES)
    doc, slot, junk, toxic = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], []
    for piece in pieces:
        stats, places, slots = describe(piece.column(0))
        doc.append(places + sum(map(len, junk)))
        slot.append(slots)
        for known, cast in zip((junk, toxic), votes(stats)):
            known.append(cast)
    doc, slot = np.concatenate(doc), np.concatenate(slot)
    junk, toxic = (np.concatenate(v) if v else np.zeros((0, n), np.int64) for v, n in ((junk, len(RULES)), (toxic, 2)))
    toxic = np.column_stack([toxic, np.array([r.said for r in sample], np.int64)])
    scorers = [fit_scorer(doc, slot, np.array([models[n].get(tuple(v), 0.5) for v in cast.tolist()], float)) for n, cast in (("junk", junk), ("toxic", toxic))]

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_slices(whole):
                doc, slot = describe(batch.column("text"))[1:]
                junk, toxic = (probability(doc, slot, batch.num_rows, w) for w in scorers)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 - junk), pa.array(toxic), pa.array((junk < 0.5) & (toxic < 0.5))],
                                                 [id_col, "quality", "toxic", "keep"])

    return rows.mapInArrow(rated, f"`{id_col}` {kind}, quality double, toxic double, keep boolean")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of all documents, people's toxicity labels voting where there are any."""
    return rate(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
