"""Quality counts against a plain count per text, and verdicts on hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tidewater.llm import host_rules

SCHEMA = "doc_id long, text string, source string"


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {at + k for at, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    seen, copies = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated), failed


def made_up_texts():
    """Texts with repeated words, lines and odd white space."""
    rnd = random.Random(5)
    texts = [None, "", " \t\n", "one", "one two", " one two three ", "a a a a", "é \U0001f600 x\n\né \U0001f600 x\n \n", "x\r\nx\r\nx", "a\x0bb\x0cc\x1fd a b"]
    for vocabulary in (3, 30, 3000):
        for length in (49, 50, 51, 400):
            texts.append("".join(f"w{rnd.randrange(vocabulary)}{rnd.choice(['# ', ' ', '  ', chr(10), ' | '])}" for _ in range(length)))
    texts.append("\n".join(["the same line again"] * 40))
    texts.append(" ".join(f"w{i}" for i in range(50_000)) + " w7 w8 w9")
    return texts


def test_counts_match_brute_force(spark):
    rows = [(i, text, "host") for i, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as words", "2 as n_words", "'x' as host", "3 as windows")
    got = {r.doc_id: r for r in host_rules.judge_documents(docs).collect()}
    for doc_id, text, _ in rows:
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute_force(text), doc_id


def plain_text(seed):
    rnd = random.Random(seed)
    return " ".join(f"word{rnd.randrange(9999)}" for _ in range(60))


def junk_text(seed):
    return " | ".join(plain_text(seed).split())


def test_a_host_full_of_junk_is_rejected_and_a_small_one_is_not(spark):
    rows = [(i, junk_text(i) if i % 10 else plain_text(i), "junk.example") for i in range(100)]
    rows += [(1000 * host + i, plain_text(1000 * host + i), f"good{host}.example") for host in range(1, 13) for i in range(20)]
    rows += [(90_001, junk_text(1), "new.example"), (90_002, plain_text(2), None), (90_003, junk_text(3), None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    rates = {r.host: r for r in host_rules.host_verdicts(host_rules.text_measures(docs)).collect()}
    assert rates["junk.example"].host_failed == ["symbols"]
    assert 0.8 < rates["junk.example"].symbols_rate < 0.9
    assert rates["good1.example"].host_failed == []
    assert rates["new.example"].symbols_rate < 1
    kept = {r.doc_id: r.kept for r in host_rules.judge_documents(docs).collect()}
    assert not any(kept[i] for i in range(100))
    assert all(kept[i] for i in kept if 1000 <= i < 90_000)
    assert kept[90_002] and not kept[90_001] and not kept[90_003]


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, plain_text(1), "a"), (1, plain_text(1), "a"), (2, None, None)], SCHEMA)
    assert sorted((r.doc_id, r.kept) for r in host_rules.judge_documents(docs).collect()) == [(1, True), (1, True), (2, False)]
    assert host_rules.judge_documents(docs.limit(0)).collect() == []
