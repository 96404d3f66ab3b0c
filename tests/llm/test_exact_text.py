"""Exact-copy groups against a plain grouping of whole texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from tidewater.llm import exact_text


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    result = {}
    for clean, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            result[doc_id] = (keep, len(members), doc_id == keep, hashlib.sha256(clean.encode()).hexdigest())
    return result


def made_up_documents():
    """Short, long, unmarked and non-Latin texts, with copies that differ in white space."""
    rnd = random.Random(3)
    bases = ["", "a b", "ab.", "é x", "\U0001f600 z", "x" * 9000, "字。" * 3000]
    bases += ["".join(rnd.choice("abcdef .!\n") for _ in range(length)) for length in (600, 5000, 20000)]
    texts = [None]
    for base in bases:
        texts += [base, base + " ", re.sub(" ", "\t\n ", base), base[:-1] + "#"]
    return list(enumerate(texts))


def test_groups_match_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as recipe", "9 as n_chars", "'y' as clean")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_text.exact_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_identifiers_are_drawn_anew_when_chunks_share_one(spark, monkeypatch):
    """The first seed gives all chunks of a length one identifier; the groups stay right."""
    real = exact_text._identifier
    weak = exact_text.F.length
    monkeypatch.setattr(exact_text, "_identifier", lambda chunk, seed: real(chunk, seed) if seed else weak(chunk).cast("string").cast("binary"))
    rows = [(1, "ab"), (2, "cd"), (3, "a b")]
    got = exact_text.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.keep_id for r in got} == {1: 3, 2: 2, 3: 3}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_text.exact_duplicates(docs).collect()) == [(1, 1, 2, True), (1, 1, 2, True), (2, 2, 1, True)]
    assert exact_text.exact_duplicates(docs.limit(0)).collect() == []
