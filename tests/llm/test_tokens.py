"""Encoding, decoding and packing against the public tokenizer libraries."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tidewater.llm.byte_pairs import SPLIT_PATTERN, MergeTransducer, StreamDecoder, decode_documents, encode_documents, parse_ranks
from tidewater.llm.packing import Encoder, Piece, SumOfSquaresPacker, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")


def made_up_texts():
    """Random mixes of scripts, signs and white space, and some odd texts."""
    rnd = random.Random(2)
    texts = [None, "", " ", "a   b \n c\n  d", "tail  ", "a" * 5000, "<|endoftext|> x", "\x1c x\x1f y", "it's 12³ é é"]
    alphabet = "ab \n\tthe'séあ\U0001f600!1 \x1c\x85٣"
    texts += ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(80))) for _ in range(1500)]
    return texts + [" ".join("".join(rnd.choice("theandrsion") for _ in range(rnd.randrange(1, 12))) for _ in range(3000))]


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS, "rb") as file:
        return parse_ranks(file.read())


def test_ids_match_the_library_and_decode_to_the_text(spark, ranks):
    texts = made_up_texts()
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids")
    decoded = {r.doc_id: r.text for r in encode_documents(docs, RANKS, decoded=True).collect()}
    for row in decode_documents(encode_documents(docs, RANKS), RANKS, block=7).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.text == text
        assert text == decoded[row.doc_id]
    assert encode_documents(docs.limit(0), RANKS).collect() == []


def test_forgetting_states_changes_nothing(ranks, monkeypatch):
    monkeypatch.setattr("tidewater.llm.byte_pairs.MAX_STATES", 10)
    library = tiktoken.Encoding("test", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    transducer = MergeTransducer(ranks)
    for text in filter(None, made_up_texts()[:300]):
        assert transducer.encode(text.encode()) == library.encode_ordinary(text)


def test_characters_split_over_tokens_are_held_back(ranks):
    stream = StreamDecoder({i: bytes([i]) for i in range(256)})
    assert [stream.feed([b]) for b in "é字".encode()] == ["", "é", "", "", "字"]
    stream.feed([0xE5])
    assert stream.finish() == "�"


def test_long_white_space_is_encoded_like_the_rest():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    text = "a" + " " * 1_200_000 + "b"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_pieces_cover_every_document_once(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = made_up_texts() + ["one long text " * 4000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 as start", "0 as offset").coalesce(2)
    rows = pack_documents(docs, path, capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc_id, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        got, at = [], 0
        for r in sorted(by_doc[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, 4 * r.length) == (at, len(want), len(r.ids))
            got += np.frombuffer(r.ids, "<u4").tolist()
            at += r.length
        assert got == want
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert sum(sum(r.length for r in p) < 256 for p in by_sequence.values()) <= 2  # one in each partition
    assert pack_documents(docs.limit(0), path).collect() == []


def test_pieces_go_where_squared_counts_are_smallest():
    packer, rnd = SumOfSquaresPacker(16), random.Random(4)
    for n in range(400):
        length = rnd.randrange(1, 16)
        before = packer.levels.copy()

        def cost(level):
            after = before.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 16
            return int((after**2).sum())

        best = min(cost(level) for level in range(17 - length) if not level or before[level])
        packer.place(Piece(n, 0, b"\0" * 4 * length, length))
        assert int((packer.levels**2).sum()) == best
