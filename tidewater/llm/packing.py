"""Packing tokenized documents into training sequences of one length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.byte_pairs import SPLIT_PATTERN
from tidewater.llm.common import slices
from tidewater.sources.tables import load

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = np.array([1], dtype="<u4").tobytes()
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

_SLICE_BYTES = 8_000_000


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return Piece(self.doc_id, self.start, self.ids[: 4 * length], self.doc_tokens), Piece(self.doc_id, self.start + length, self.ids[4 * length :], self.doc_tokens)


@dataclass
class SumOfSquaresPacker:
    """Places pieces online so that partly filled windows stay few at every fill level.

    ``levels[f]`` counts the windows filled to ``f``.  A piece goes to the level
    that makes the sum of squared counts smallest, or opens a window if that
    does; full windows are no longer counted.
    """

    capacity: int
    levels: np.ndarray = field(init=False)
    windows: dict[int, list[list[Piece]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.levels = np.zeros(self.capacity + 1, dtype=np.int64)

    def _level(self, length: int) -> int:
        """The fill level to add ``length`` tokens to; 0 opens a window."""
        last = self.capacity - length
        before, after = self.levels[: last + 1], self.levels[length:]
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1
        change[last] = 1 - 2 * before[last]
        open_ = before > 0
        open_[0] = True
        change[~open_] = np.iinfo(np.int64).max
        return last - int(np.argmin(change[::-1]))  # of equal levels, the fullest

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece shorter than a window; returns the window if that fills it."""
        level = self._level(piece.length)
        window = []
        if level:
            self.levels[level] -= 1
            window = self.windows[level].pop()
        window.append(piece)
        level += piece.length
        if level == self.capacity:
            return window
        self.levels[level] += 1
        self.windows.setdefault(level, []).append(window)
        return None

    def finish(self) -> Iterator[list[Piece]]:
        """The windows still open, the fullest topped up with cut pieces of the emptiest."""
        rest = [(level, w) for level in sorted(self.windows) for w in self.windows[level]]
        spare: list[Piece] = []
        while rest:
            level, window = rest.pop()
            while level < self.capacity and (spare or rest):
                if not spare:
                    spare = rest.pop(0)[1]
                piece = spare.pop()
                if piece.length > self.capacity - level:
                    piece, left = piece.cut(self.capacity - level)
                    spare.append(left)
                window.append(piece)
                level += piece.length
            yield window
        if spare:
            yield spare


def _bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids of whole texts, by a byte-level tokenizer file.

    Ids that rise in the order of merges, as byte-level vocabularies have them, let
    the faster of two tokenizer libraries do the work.  It gives up on some very
    long runs of white space, which go to the other one.
    """

    def __init__(self, vocabulary: str):
        self._vocabulary = vocabulary
        byte, model = _bytes_of_characters(), json.loads(vocabulary)["model"]
        merged = {"".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]}
        ranks = {bytes(byte[c] for c in token): id_ for token, id_ in model["vocab"].items() if len(token) == 1 or token in merged}
        self._fast = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _thorough(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        return tokenizer

    def encode(self, text: str) -> bytes:
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        except ValueError:
            return np.array(self._thorough.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    A document is the ids of its text, then id 1.  Full windows of a long
    document become sequences at once; what is left of it is placed among partly
    filled windows by the sum-of-squares rule.  Each partition packs its own
    documents and leaves one sequence short at most.

    Returns one row per piece: ``doc_id``, ``start`` in the document's ids,
    ``length``, the ``ids`` as little-endian unsigned 32-bit integers,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  A null or
    empty text still has its closing id.  Repeated rows are packed each.
    ``tokenizer_path`` is a byte-level tokenizer file that the driver can read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def pieces(doc_id: int | None, ids: bytes) -> Iterator[Piece]:
        total = len(ids) // 4
        for start in range(0, total, capacity):
            yield Piece(doc_id, start, ids[4 * start : 4 * (start + capacity)], total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, packer = Encoder(vocabulary.value), SumOfSquaresPacker(capacity)
        sequence = TaskContext.get().partitionId() << 32

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            columns: list[list] = [[] for _ in range(7)]
            for window in windows:
                offset = 0
                for p in window:
                    for column, value in zip(columns, (p.doc_id, p.start, p.length, p.ids, p.doc_tokens, sequence, offset), strict=True):
                        column.append(value)
                    offset += p.length
                sequence += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for batch in slices(batches, "text", _SLICE_BYTES):
            full = []
            encoded = [encoder.encode(t or "") for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                for piece in pieces(doc_id, ids + END_OF_DOCUMENT):
                    window = [piece] if piece.length == capacity else packer.place(piece)
                    if window:
                        full.append(window)
            yield rows(full)
        yield rows(list(packer.finish()))

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(load(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
