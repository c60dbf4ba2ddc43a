"""Secret spans against plain regular expressions, and random strings among ordinary ones. All secrets are made up."""

import random
import re
import string

import numpy as np

from bunseki.llm import secrets


def plain_spans(text):
    rules = [(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
              r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
             (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    return sorted((m.start(), k, m.end()) for k, (rule, good) in enumerate(rules) for m in re.finditer(rule, text) if good(m))


def test_known_forms_match_regular_expressions():
    rng = random.Random(5)
    parts = ["password", "PassWD", "secret", "toKen", "toKen", "ſecret", "api_key", "apikey", "'", '"', " ", "  ", ":", "=", "ab", "x1+/_.=-", "AKIA",
             "AKIAAKIA", "Z9" * 8, "0f" * 6, "é", "😀", "\n", "f"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 16)))
        assert sorted(secrets.known_forms(text)) == plain_spans(text), text


def test_departure_of_random_strings_follows_its_distribution():
    rng = np.random.default_rng(1)
    for size in (10, 16, 64):
        chances = np.array([secrets.chance_if_random(d) for d in secrets.battery(rng.integers(0, size, (4000, 40)), size)])
        assert abs((chances < 0.5).mean() - 0.5) < 0.08 and (chances < secrets.LEAST_RANDOM).mean() < 0.01


def test_random_strings_are_told_from_ordinary_ones(spark):
    rng = random.Random(7)
    words = ("the council meets on the first day of each month and reads the letters that people sent to its members about roads water "
             "schools and parks After the meeting notes are written down and shared with everyone who asked for them").split()
    prose = lambda n: " ".join(rng.choices(words, k=n))
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(40)]
    plain = ["".join(w.capitalize() for w in rng.choices(words, k=9)) for _ in range(200)] + ["ab" * 15, "=" * 40, "a" * 300_000,
             string.ascii_lowercase + string.digits]
    rows = [(i, f"{prose(80)} {w} é {prose(20)}", "x") for i, w in enumerate(keys + plain)]
    rows += [(1000, None, None), (1001, "", "x"), (None, "token = abcdef", "x"), (0, rows[0][1], "x")]
    got = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    hits = [r.doc_id for r in got if any(s.kind == "random" for s in r.spans)]
    right = sum(d < len(keys) for d in hits)
    assert len(got) == len(rows) and right >= 0.9 * len(keys) and len(hits) - right <= 0.1 * len(hits)
    texts = {r[0]: r[1] for r in rows}
    assert all(texts[r.doc_id][s.start:s.end] in keys for r in got for s in r.spans if r.doc_id in range(len(keys)) and s.kind == "random")
    assert [[tuple(s) for s in r.spans] for r in got if r.doc_id is None] == [[(0, "assign", 14)]]
    assert all(not r.spans for r in got if r.doc_id in (1000, 1001))


def test_empty_table(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
