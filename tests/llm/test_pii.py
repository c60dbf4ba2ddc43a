"""Personal-data spans against regular expressions over whole texts. All addresses and numbers are made up."""

import random
import re

from bunseki.llm import pii


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(int(d) * 2, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)]
    return [(k, m.start(), m.end()) for k, rule, good in rules for m in re.finditer(rule, text) if good(m[0])]


def test_spans_match_regular_expressions():
    rng = random.Random(3)
    parts = ["a", "b.c", "@", "@x.org", ".", "..", "-", " ", "+", "+1", "(", ")", "1", "12", "255", "256", "1.2.3.4", "0001",
             "4111 1111 1111 1111", "4111111111111111", "é", "😀", "\n", "٣", "%", "+1 (555) 010-9999", "token="]
    cues = pii._automaton()
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        found = [s for s in pii.find_spans(text, cues) if s[0] in pii.BASE_KINDS]
        assert found == plain_spans(text), text


def test_operator(spark):
    rows = [(1, "Mail jo@mail.example.com or see https://example.com/a?b=c now", "x"), (2, None, None), (3, "", "y"),
            (3, "api_key = 'ab12cd34ef' 😀 +1 (555) 010-9999", "y"), (4, "z" * 300_000 + " 10.0.0.1", "y")]
    got = pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert [r.redacted for r in got[:4]] == ["Mail [email] or see [url] now", "", "", "api_key = '[account]' 😀 [phone]"]
    assert [(s.kind, s.start, s.end) for s in got[4].spans] == [("ip", 300_001, 300_009)]
    assert pii.personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
