"""Archives written and read back, whole and with bytes damaged by the test."""

from __future__ import annotations

import hashlib

from tidewater.llm.web_archive import make_record, read_archives, salvage, write_archives

PAGES = "page_id bigint, url string, html string"


def record(page_id: int, payload: bytes) -> bytes:
    return make_record(page_id, "http://example.com/", payload, hashlib.sha256(payload).hexdigest(), None, "2026-01-01T00:00:00Z")


def test_pages_come_back_with_revisits(spark, tmp_path):
    long = "é" * 60
    rows = [(3, "http://a/", long), (1, None, long), (2, "http://b/", "x"), (4, "http://c/", "x"), (5, "u", None), (None, "u", "n")]
    write_archives(spark.createDataFrame(rows, PAGES).selectExpr("*", "1 as digest", "2 as stored"), f"{tmp_path}/w")
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in read_archives(spark, f"{tmp_path}/w").collect()}
    assert got["urn:page:1"] == ("response", None, 120, long.encode())
    assert got["urn:page:3"] == ("revisit", "urn:page:1", 120, None)
    assert got["urn:page:4"][:3] == ("response", None, 1)
    assert got["urn:page:5"][2:] == (0, b"")
    assert len(got) == 6


def test_an_empty_table_gives_an_empty_archive(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES), f"{tmp_path}/w")
    assert read_archives(spark, f"{tmp_path}/w").collect() == []


def test_records_after_damage_are_recovered():
    """The middle record is deliberately corrupted."""
    parts = [record(i, b"payload %d " % i * 50) for i in range(3)]
    broken = bytearray(parts[1])
    broken[len(broken) // 2] ^= 0xFF
    found = list(salvage(parts[0] + bytes(broken) + parts[2] + parts[0][:40]))
    assert [f.get("record_id") for f in found] == ["urn:page:0", None, "urn:page:2", None]
    gap = found[1]
    assert (gap["position"], gap["length"]) == (len(parts[0]), len(broken))
    assert sum(f["length"] for f in found) == sum(map(len, parts)) + 40


def test_plain_records_are_found_after_junk():
    import gzip

    plain = gzip.decompress(record(7, b"text"))
    assert [f.get("payload") for f in salvage(b"junk" + plain + plain)] == [None, b"text", b"text"]


def test_every_record_of_one_large_member_is_found():
    """The second archive is deliberately cut short, and the third holds a damaged record."""
    import gzip
    import random

    plain = [gzip.decompress(record(i, random.Random(i).randbytes(500))) for i in range(5)]
    whole = gzip.compress(b"".join(plain))
    assert [f.get("record_id") for f in salvage(whole)] == [f"urn:page:{i}" for i in range(5)]
    cut = [f.get("record_id") for f in salvage(whole[: len(whole) * 3 // 4])]
    assert cut == ["urn:page:0", "urn:page:1", "urn:page:2", None]
    damaged = gzip.compress(plain[0] + plain[1][:-40] + plain[2])
    assert [f.get("record_id") for f in salvage(damaged)] == ["urn:page:0", None, "urn:page:2"]
