"""Secrets in texts: known forms by pattern, and strings of any form that look as random as a generated key."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunseki.llm.common import checkpoint, id_and_text
from bunseki.plans.common import table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

SYMBOLS = string.digits + string.ascii_letters + "+/-_"
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
# Alphabets of common encodings; a string is tested in the first that holds all its characters.
ENCODINGS = [string.digits, string.digits + "abcdef", string.digits + "ABCDEF", string.ascii_uppercase + "234567",
             string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase, string.digits + string.ascii_letters,
             string.digits + string.ascii_letters + "+/", string.digits + string.ascii_letters + "-_", SYMBOLS]
LENGTHS = np.array([20, 24, 28, 32, 40, 48, 64, 96, 128, 192])
SIMULATED = 4_000
LEAST_RANDOM = 1e-3

BREAK = len(SYMBOLS)
CODES = np.full(256, -1, np.int64)
CODES[list(SYMBOLS.encode())] = np.arange(BREAK)
CODES[0] = BREAK


def battery(codes: np.ndarray, size: int) -> np.ndarray:
    """Departure from randomness of each row of symbol codes below ``size``: about chi-squared with 3 degrees if random.

    Adds the squared z-scores of three tests: even use of the alphabet (chi-squared),
    runs above and below its middle, and correlation of neighbours.
    """
    rows, length = codes.shape
    counts = np.bincount((codes + size * np.arange(rows)[:, None]).ravel(), minlength=rows * size).reshape(rows, size)
    uneven = (counts.astype(float) ** 2).sum(axis=1) * size / length - length
    z_even = (uneven - (size - 1)) / math.sqrt(2 * (size - 1) * (length - 1) / length)

    high = codes >= size / 2
    above = high.sum(axis=1).astype(float)
    runs = 1 + (high[:, 1:] != high[:, :-1]).sum(axis=1)
    expected = 1 + 2 * above * (length - above) / length
    spread = (expected - 1) * (expected - 2) / (length - 1)
    centred = codes - codes.mean(axis=1, keepdims=True)
    power = (centred ** 2).sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        z_runs = np.where(spread > 0, (runs - expected) / np.sqrt(spread), length)
        z_serial = np.where(power > 0, ((centred[:, 1:] * centred[:, :-1]).sum(axis=1) / power + 1 / length) * math.sqrt(length), length)
    return z_even ** 2 + z_runs ** 2 + z_serial ** 2


def chance_if_random(departure: float) -> float:
    """Probability of at least this departure in a random string."""
    return math.erfc(math.sqrt(departure / 2)) + math.sqrt(2 * departure / math.pi) * math.exp(-departure / 2)


def ordinary_departures(pairs: np.ndarray) -> np.ndarray:
    """Sorted departures of simulated ordinary strings, by encoding and length.

    ``pairs`` counts which symbol follows which in running text, other characters being
    left out. Strings are drawn from these transitions within each encoding's alphabet.
    """
    rng = np.random.default_rng(23)
    out = np.zeros((len(ENCODINGS), len(LENGTHS), SIMULATED), np.float32)
    for e, alphabet in enumerate(ENCODINGS):
        inside = CODES[list(alphabet.encode())]
        steps = pairs[np.ix_(inside, inside)] + 1 / len(inside)
        ends = np.cumsum(steps / steps.sum(axis=1, keepdims=True), axis=1)
        start = np.cumsum(steps.sum(axis=1) / steps.sum())
        codes = np.zeros((SIMULATED, LENGTHS[-1]), np.int64)
        draws = rng.random(codes.shape)
        codes[:, 0] = np.minimum(np.searchsorted(start, draws[:, 0]), len(inside) - 1)
        for i in range(1, codes.shape[1]):
            codes[:, i] = np.minimum((draws[:, i, None] > ends[codes[:, i - 1]]).sum(axis=1), len(inside) - 1)
        for x, length in enumerate(LENGTHS):
            out[e, x] = np.sort(battery(codes[:, :length], len(inside)))
    return out


def chance_if_ordinary(token: str, ordinary: np.ndarray) -> float:
    """Share of ordinary strings of the token's encoding and length that look as random; 1 if the token doesn't look random."""
    used = set(token)
    e = next(i for i, alphabet in enumerate(ENCODINGS) if used <= set(alphabet))
    codes = np.array([[ENCODINGS[e].index(ch) for ch in token]])
    departure = float(battery(codes, len(ENCODINGS[e]))[0])
    if chance_if_random(departure) < LEAST_RANDOM:
        return 1.0
    same_length = ordinary[e, np.searchsorted(LENGTHS, len(token), "right") - 1]
    return (1 + int(np.searchsorted(same_length, departure, "right"))) / (1 + SIMULATED)


def _pairs(rows: DataFrame) -> np.ndarray:
    """How often each symbol follows each other in all texts, long unbroken strings left out.

    Each text counts as it is and with capitalised words, since ordinary long strings often join such words.
    """
    width = BREAK + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                plain = TOKEN.sub("\0", text)
                codes = CODES[np.frombuffer(f"{plain}\0{plain.title()}\0".encode(), np.uint8)]
                codes = codes[codes >= 0]
                if len(codes) > 1:
                    total += np.bincount(codes[:-1] * width + codes[1:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    out = np.zeros(width * width)
    for r in rows.mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        out[r.pair] = r.n
    return out.reshape(width, width)


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, place in ``KINDS``, end) of assigned values, access keys and long hexadecimal strings."""
    return [*((m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 6),
            *((m.start(), 1, m.end()) for m in ACCESS.finditer(text)), *((m.start(), 2, m.end()) for m in HEX.finditer(text))]


def _largest_discovery(chances: list[tuple[float, int]], level: float) -> float:
    """The largest chance to accept so that at most ``level`` of all accepted strings are expected to be ordinary."""
    tested, ranked, limit = sum(n for _, n in chances), 0, 0.0
    for chance, n in sorted(chances):
        ranked += n
        if chance * tested <= level * ranked:
            limit = chance
    return limit


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", level: float = 0.05) -> DataFrame:
    """(id_col, spans) for every row; spans are structs (start, kind, end) in code points, by start, then kind.

    Three kinds have known forms: a value assigned to a word such as ``password``
    (``assign``), a cloud access key (``access``) and 24 or more hexadecimal digits
    (``hex``). ``random`` covers unbroken strings of 20 or more characters in any common
    encoding that pass the tests for randomness and stand out from ordinary strings of
    their encoding and length. How ordinary strings behave is learned from all texts.
    The limit is set over all distinct strings of the table, so that at most the share
    ``level`` of those reported as ``random`` is expected to be ordinary
    (Benjamini-Hochberg). Kinds may overlap.

    A null or empty text has no spans. Repeated rows are each reported; copies of a string
    count once towards the limit. An empty table gives an empty result.
    """
    rows = id_and_text(docs, id_col, text_col)
    ordinary = ordinary_departures(_pairs(rows))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, tested = [], []
            for text in batch.column("text").to_pylist():
                known.append([{"start": a, "kind": k, "end": b} for a, k, b in known_forms(text)])
                tested.append([{"start": m.start(), "end": m.end(), "token": m[0], "chance": chance_if_ordinary(m[0], ordinary)}
                               for m in TOKEN.finditer(text)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(known, KNOWN), pa.array(tested, TESTED)], ["id", "known", "tested"])

    found = rows.mapInArrow(scanned, f"id {rows.schema['id'].dataType.simpleString()}, known array<struct<start: long, kind: int, end: long>>, "
                                     "tested array<struct<start: long, end: long, token: string, chance: double>>")
    digest = F.transform("tested", lambda t: F.struct(t["start"], t["end"], F.xxhash64(t["token"]).alias("token"), t["chance"]))
    found = checkpoint(found.withColumn("tested", digest))
    distinct = found.select(F.explode("tested").alias("t")).select("t.token", "t.chance").distinct()
    limit = _largest_discovery([(r.chance, r.n) for r in distinct.groupBy("chance").agg(F.count("*").alias("n")).collect()], level)
    random = F.transform(F.filter("tested", lambda t: t["chance"] <= limit),
                         lambda t: F.struct(t["start"], F.lit(KINDS.index("random")).alias("kind"), t["end"]))
    names = F.array(*map(F.lit, KINDS))
    return found.select(F.col("id").alias(id_col), F.transform(F.array_sort(F.concat("known", random)), lambda s: F.struct(
        s["start"].alias("start"), names[s["kind"]].alias("kind"), s["end"].alias("end"))).alias("spans"))


KNOWN = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
TESTED = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("token", pa.string()), ("chance", pa.float64())]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    found = find_secrets(table(spark, data_dir, "documents"))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *[count(k) for k in KINDS[:3]],
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        joined("spans").alias("spans"), count("random"))
