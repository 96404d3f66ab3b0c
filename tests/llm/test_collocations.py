"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tidewater.llm import collocations as mining

SCHEMA = "text string, lang string"


def brute_force(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, of in counts.items():
        frequent = [p for p in of if len(p) > 1 and of[p] >= min_count]
        inside = {(p[i : i + n], of[p]) for p in frequent for n in range(2, len(p)) for i in range(len(p) - n + 1)}
        found = []
        for p in frequent:
            if (p, of[p]) not in inside:
                score, k = min((1000 * of[p] * totals[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -of[p], " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_rows():
    """Random words with common phrases, overlaps, odd separators and characters."""
    rnd = random.Random(11)
    vocabulary = ["the", "The", "of", "é", "\U0001f600", "new", "york", "a", "x\x1fy", "0"]
    rows = [(None, "en"), ("", None), (" \t", "de"), ("a a a a a a a\x0ba a", None), ("the " * 50, "en")]
    for i in range(300):
        words = [rnd.choice(vocabulary + ["new york city hall", "in spite of the rain"]) + rnd.choice([" "] * 12 + [", ", "\n", "\t", "  ", "!", "\r\n", ";"]) for _ in range(rnd.randrange(60))]
        rows.append(("".join(words), ["en", "en", "de", None][i % 4]))
    return rows


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n", "'x' as phrase", "2 as words")
    return sorted(tuple(r) for r in mining.collocations(docs, **options).collect())


def test_phrases_match_brute_force(spark):
    rows = made_up_rows()
    for min_count, top in ((5, 10_000), (40, 7)):
        expected = brute_force(rows, min_count, top)
        assert len(expected) > 15
        assert found(spark, rows, min_count=min_count, top=top) == expected


def test_phrases_that_share_a_fingerprint_are_told_apart():
    """All words get one hash, so all phrases of a length share their fingerprint."""
    ids = np.array([0, 1, 2, 0, 1, 3, 0, 1], np.uint32)
    block = mining._Words(np.full(4, 7, np.uint64).tobytes(), ids.tobytes())
    everything = [np.full(1, -1, np.int64).view(np.uint64)] * 5
    at, times = block.phrases(2, everything)
    assert {tuple(ids[i : i + 2].tolist()): n for i, n in zip(at, times.tolist(), strict=True)} == {(0, 1): 3, (1, 2): 1, (2, 0): 1, (1, 3): 1, (3, 0): 1}


def test_only_the_first_half_of_fingerprints_is_counted():
    """Two words whose hashes differ in the last bits alone are one entry, for the texts to tell apart."""
    hashes = np.array([(5 << 32) + 1, (5 << 32) + 3, (9 << 32) + 1], np.uint64)
    batch = pa.RecordBatch.from_pydict({"hashes": [hashes.tobytes()], "ids": [np.array([0, 1, 2, 0], np.uint32).tobytes()]})
    [counts] = mining._counter(1, SimpleNamespace(value=[]))(iter([batch]))
    assert counts.to_pydict() == {"fingerprint": [5 << 32, 9 << 32], "times": [3, 1]}


def test_scores_beyond_64_bits_are_exact(spark):
    phrases = spark.createDataFrame([("en", "a", 1, 3_000_000_019), ("en", "b", 1, 3_000_000_019), ("en", "a b", 2, 3_000_000_001)], "lang string, phrase string, size int, a long")
    totals = spark.createDataFrame([("en", 9_000_000_000_007)], "lang string, n long")
    [row] = mining._scored(phrases, totals).collect()
    assert row.score == 1000 * 3_000_000_001 * 9_000_000_000_007 // 3_000_000_019**2


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, None), ("a b", "en")], SCHEMA)
    assert mining.collocations(docs).collect() == []
    assert mining.collocations(docs.limit(0)).collect() == []
