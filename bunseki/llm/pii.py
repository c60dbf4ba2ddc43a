"""Personal data in texts: cues found by an Aho-Corasick automaton, expanded by small local parsers."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunseki.functions.columns import c
from bunseki.plans.common import table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

DIGITS = frozenset("0123456789")
ALNUM = DIGITS | frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOCAL, LABEL, PHONE = ALNUM | frozenset("._%+-"), ALNUM | {"-"}, DIGITS | frozenset(" ().-")
URL_END = frozenset(" \t\n\r\x0b\x0c\"'<>|\\^`{}")
VALUE = re.compile(r"""(?:[ _-]?(?i:number|no\.?|id))?[ ]{0,3}[:=][ ]{0,3}["']?([A-Za-z0-9_+/=.-]{6,})""")

# Schemes that open an address, and words that announce an account number or a credential.
SCHEMES = ("http://", "https://", "ftp://")
CUES = ("password", "passwd", "token", "api_key", "apikey", "secret", "account", "iban", "ssn", "passport")


def _automaton() -> ahocorasick.Automaton:
    cues = ahocorasick.Automaton()
    for word, kind in [("@", "email"), ("+", "phone"), *((d, "digit") for d in DIGITS), *((s, "url") for s in SCHEMES),
                       *((v, "account") for c in CUES for v in {c, c.upper(), c.capitalize()})]:
        cues.add_word(word, (kind, len(word)))
    cues.make_automaton()
    return cues


def _run(text: str, at: int, allowed: frozenset) -> int:
    """End of the run of allowed characters from ``at`` on."""
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _email(text: str, at: int, free: int) -> tuple[int, int] | None:
    start = at
    while start > free and text[start - 1] in LOCAL:
        start -= 1
    end = _run(text, at + 1, LABEL)
    if start == at or end == at + 1:
        return None
    first = end
    while end < len(text) and text[end] == "." and (more := _run(text, end + 1, LABEL)) > end + 1:
        end = more
    return (start, end) if end > first else None


def _ip(text: str, at: int) -> tuple[int, bool]:
    """End of four dotted digit runs from ``at`` (or of what there is), and whether it is an address."""
    ends = [_run(text, at, DIGITS)]
    while len(ends) < 4 and text[ends[-1]:ends[-1] + 1] == "." and (more := _run(text, ends[-1] + 1, DIGITS)) > ends[-1] + 1:
        ends.append(more)
    parts = text[at:ends[-1]].split(".")
    small = all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    return ends[-1], len(ends) == 4 and small


def _card(text: str, at: int) -> tuple[int, bool]:
    """End of the digits from ``at`` with single blanks or hyphens between, and whether they are a card number."""
    end = _run(text, at, DIGITS)
    while text[end:end + 1] in (" ", "-") and text[end + 1:end + 2] in DIGITS:
        end = _run(text, end + 1, DIGITS)
    if end - at > 40:
        return end, False
    digits = [int(c) for c in text[at:end] if c in DIGITS]
    checksum = sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])
    return end, 16 <= len(digits) <= 19 and checksum % 10 == 0


def _phone(text: str, at: int) -> tuple[int, int] | None:
    if text[at + 1:at + 2] not in DIGITS:
        return None
    end = _run(text, at + 1, PHONE)
    while text[end - 1] not in DIGITS:
        end -= 1
    return (at, end) if end - at >= 4 else None


def _account(text: str, end: int) -> tuple[int, int] | None:
    """The value after an identifier cue and ``:`` or ``=``, if it has a digit."""
    value = VALUE.match(text, end)
    return value.span(1) if value and not DIGITS.isdisjoint(value[1]) else None


def find_spans(text: str, cues: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data in code points, end exclusive, by kind in the order of ``KINDS``, then start.

    Matches of one kind never overlap and are taken from the left; kinds are independent of each other.
    """
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in cues.iter(text):
        at = last - length + 1
        if kind == "digit":
            if at >= done["ip"]:
                end, good = _ip(text, at)
                done["ip"] = end
                if good:
                    found["ip"].append((at, end))
            if at >= done["card"]:
                end, good = _card(text, at)
                done["card"] = end
                if good:
                    found["card"].append((at, end))
        elif at >= done[kind]:
            if kind == "email":
                span = _email(text, at, done["email"])
            elif kind == "phone":
                span = _phone(text, at)
            elif kind == "url":
                end = last + 1
                while end < len(text) and text[end] not in URL_END:
                    end += 1
                span = (at, end) if end > last + 1 else None
            else:
                span = _account(text, last + 1)
            if span:
                done[kind] = span[1]
                if kind != "phone" or 8 <= sum(c in DIGITS for c in text[slice(*span)]) <= 15:
                    found[kind].append(span)
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Spans of personal data and the text with each span replaced by its kind in brackets.

    Returns (id_col, *keep, spans, redacted); a null text counts as empty. Overlapping
    spans of different kinds are replaced together, named after the earliest.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cues = _automaton()
        for batch in batches:
            spans, clean = [], []
            for text in batch.columns[-1].to_pylist():
                found = find_spans(text, cues)
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                clean.append(_redacted(text, found))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, SPANS), pa.array(clean, pa.string())],
                                             [*batch.schema.names[:-1], "spans", "redacted"])

    # Columns travel under numbered names, so that none clashes with another.
    rows = docs.select(*[c(name).alias(f"c{i}") for i, name in enumerate((id_col, *keep))],
                       F.coalesce(c(text_col).cast("string"), F.lit("")).alias("text"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    found = rows.mapInArrow(scanned, f"{kinds}, spans array<struct<kind: string, start: long, end: long>>, redacted string")
    return found.toDF(id_col, *keep, "spans", "redacted")


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and positions of the personal data in every document."""
    found = personal_data(table(spark, data_dir, "documents")).drop("redacted")
    one = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in BASE_KINDS],
                        F.sha2(F.concat_ws(",", F.transform(base, one)), 256).alias("base_sha256"),
                        F.concat_ws(",", F.transform("spans", one)).alias("spans"))
