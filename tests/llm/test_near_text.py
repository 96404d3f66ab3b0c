"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tidewater.llm import near_text
from tidewater.llm.near_text import near_duplicates


def brute_force(rows, words, percent=80):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    component = {i: i for i in sets}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                component[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def made_up_documents():
    """Copies with edits, chains of edits, short texts of a few words and odd rows."""
    rnd = random.Random(7)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [None, "", " \t\n", "one", "One", "one two", "one two three", "É x", "é x"]
    for length in (4, 5, 6, 8, 11, 14, 17, 30, 90, 400):
        base = [rnd.choice(vocabulary) for _ in range(length)]
        for _ in range(12):
            texts.append(" ".join(base))
            for _ in range(max(1, length // 25)):
                base[rnd.randrange(length)] = rnd.choice(vocabulary)
            if rnd.random() < 0.3:
                base = base[:-1] + ["end"]
    rnd.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("words", [2, 5])
def test_groups_match_brute_force(spark, words):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as component", "1 as sketch", "2 as doc")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=words).collect()}
    assert got == brute_force(rows, words)


def test_repeated_rows_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (7, "a  B c"), (8, None)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0), r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 5, True), (5, 5, True), (5, 5, True), (7, 5, False), (8, 8, True)]
    assert near_duplicates(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        near_duplicates(docs, percent=70)


def edited_copies(seed, copies, length, changes):
    """Copies of one made-up text, each with its own changed words: some pairs are near enough, most are not."""
    rnd = random.Random(seed)
    base = [f"w{i}" for i in range(length)]
    rows = []
    for doc_id in range(copies):
        text = list(base)
        for at in rnd.sample(range(length), changes):
            text[at] = f"{rnd.choice('abc')}{at}"
        rows.append((doc_id, " ".join(text)))
    return rows


@pytest.mark.parametrize("block_rows", [1_000, 40])
def test_every_pair_of_a_family_of_edited_copies_is_compared(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_text, "BLOCK_ROWS", block_rows)
    rows = edited_copies(3, 150, 300, 11)
    expected = brute_force(rows, 2)
    assert 10 < sum(kept for _, _, kept in expected.values()) < 140
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=2).collect()}
    assert got == expected


def test_lists_of_nearly_the_same_documents_are_compared_once(spark):
    rows = edited_copies(3, 150, 300, 11)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = near_text._sketches(docs, 2).withColumnRenamed("doc_id", "doc").selectExpr("*", "doc AS component").cache()
    lists = near_text._inverted_lists(sets).groupBy("run").count().where("count > 3")
    in_lists = lists.groupBy().sum("count").first()[0]
    assert 0 < 3 * near_text._open_blocks(sets).count() < in_lists


def test_lists_of_one_document_are_not_moved(spark):
    rnd = random.Random(5)
    rows = [(i, " ".join(f"w{rnd.randrange(5_000)}" for _ in range(200))) for i in range(200)]
    rows += [(200 + i, text + " end") for i, text in rows[:10]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lists = near_text._inverted_lists(near_text._sketches(docs, 2).withColumnRenamed("doc_id", "doc")).cache()
    several = {r.run: r["count"] for r in lists.groupBy("run").count().where("count > 1").collect()}
    named = near_text._named(lists)
    assert {r.run: r.n for r in named.collect()} == several
    moved = near_text._shared(lists, named)
    assert moved.where(moved.run.isin(list(several))).count() == sum(several.values())
    assert 4 * moved.count() < lists.count()
