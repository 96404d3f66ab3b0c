"""Spans of personal data against the plain patterns.  All numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re

from tidewater.llm.personal_data import BASE_KINDS, find_personal_data, passes_luhn, passes_mod97, personal_spans, redact, redact_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def brute_force(text):
    spans = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if confirmed(k, m[0])]
    return sorted(spans, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def test_base_spans_match_the_patterns():
    rnd = random.Random(5)
    texts = ["".join(rnd.choice("a12 .@-+(0)5") for _ in range(90)) for _ in range(3000)]
    texts += ["4111 1111-1111 1111, a.b+c@d-e.co.uk +44 (0)20 7946 0958 10.0.0.256 10.0.0.25", "é\U0001f600 x@y.z"]
    for text in texts:
        assert [(s["kind"], s["start"], s["end"]) for s in personal_spans(text) if s["kind"] in BASE_KINDS] == brute_force(text)


def test_long_runs_take_linear_time():
    run = "a" * 300_000 + "1" * 300_000
    assert personal_spans(run + "@" + run) == []


def test_checksums_and_context():
    assert passes_mod97("GB82WEST12345698765432") and not passes_mod97("GB83WEST12345698765432")
    plain, helped, doubted = (personal_spans(t)[0]["score"] for t in ("see 10.0.0.1", "server 10.0.0.1", "version 10.0.0.1"))
    assert doubted < plain < helped
    assert [s["kind"] for s in personal_spans("IBAN GB82 WEST 1234 5698 7654 32.")] == ["iban"]


def test_redaction_keeps_rows_columns_and_clean_texts(spark):
    rows = [(1, "write to a@b.cc now", 19, "x"), (2, "clean", 5, None), (3, None, None, None), (4, "a@b.cc", 99, "odd count"), (1, "write to a@b.cc now", 19, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    got = redact_documents(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "write to [email] now", 20, "x"), (2, "clean", 5, None), (3, None, None, None), (4, "[email]", 99, "odd count"), (1, "write to [email] now", 20, "x")], key=str
    )
    assert redact("call +44 20 7946 0958") == "call [phone]"
    assert {r.doc_id: len(r.spans) for r in find_personal_data(docs).collect()} == {1: 1, 2: 0, 3: 0, 4: 1}
    assert find_personal_data(docs.limit(0)).collect() == []
