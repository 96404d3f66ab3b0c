"""Byte-level BPE as a finite-state transducer, and streaming decoding."""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import slices
from tidewater.sources.tables import load

# Pieces that are encoded separately: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# States and pieces kept before they are forgotten and made anew on demand.  Together
# they take about 250 MB of a worker's memory; a longer piece isn't kept.
MAX_STATES = 200_000
MAX_PIECES = 600_000
_LONGEST_KEPT = 64

_SLICE_BYTES = 8_000_000
_NEVER = 1 << 62

# A reading of the input so far: the last token read, the place in the token
# tree inside the next one (0 between tokens), and tokens not yet emitted.
Reading = tuple[int, int, tuple[int, ...]]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class MergeTransducer:
    """Turns the bytes of a piece into the tokens that merging by rank gives.

    Merging gives the one sequence of tokens in which every two neighbours also
    stay apart when merged on their own.  That makes encoding a nondeterministic
    transducer over the tree of all tokens: at each byte a reading may close the
    current token, if it agrees with the one before, or go on inside it.  Sets of
    readings are made into single states the first time they occur.  A step
    emits the tokens that all readings share, which is settled at the latest
    after as many bytes as the longest token has.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._apart: dict[tuple[int, int], bool] = {}
        self._child: dict[tuple[int, int], int] = {}
        self._token_at: dict[int, int] = {}
        self._inner: set[int] = set()
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self._inner.add(node)
                node = self._child.setdefault((node, byte), len(self._child) + 1)
            self._token_at[node] = rank
        self._forget()

    def _forget(self) -> None:
        self._states: list[tuple[Reading, ...]] = [((-1, 0, ()),)]
        self._numbers = {self._states[0]: 0}
        self._steps: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _merged(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for bytes and tokens no merge reaches."""
        if token not in self._halves:
            parts = [bytes([b]) for b in self._tokens[token]]
            while len(parts) > 2:
                rank, at = min((self._ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == _NEVER:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = (self._ranks[parts[0]], self._ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[token]

    def _reached(self, token: int) -> bool:
        return len(self._tokens[token]) == 1 or self._merged(token) is not None

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge ever crosses the border between two neighbouring tokens.

        Goes back in time from the finished tokens: each step undoes the later
        merge of the two at the border, and asks whether those exposed would have
        merged with each other before being merged away from it.
        """
        known = self._apart.get((left, right))
        if known is not None:
            return known
        a, b, a_gone, b_gone = left, right, _NEVER, _NEVER
        apart = True
        while True:
            rank = self._ranks.get(self._tokens[a] + self._tokens[b], _NEVER)
            if rank < a_gone and rank <= b_gone and rank != _NEVER:
                apart = False
                break
            a_halves, b_halves = self._merged(a), self._merged(b)
            if a_halves and (not b_halves or a > b):
                a_gone, a = a, a_halves[1]
            elif b_halves:
                b_gone, b = b, b_halves[0]
            else:
                break
        self._apart[left, right] = apart
        return apart

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        readings: list[Reading] = []
        for last, node, held in self._states[state]:
            node = self._child.get((node, byte), -1)
            token = self._token_at.get(node)
            if token is not None and self._reached(token) and (last < 0 or self._stay_apart(last, token)):
                readings.append((token, 0, (*held, token)))
            if node in self._inner:
                readings.append((last, node, held))
        emitted = os.path.commonprefix([held for _, _, held in readings])
        key = tuple(sorted((last, node, held[len(emitted) :]) for last, node, held in readings))
        number = self._numbers.get(key)
        if number is None:
            number = self._numbers[key] = len(self._states)
            self._states.append(key)
        self._steps[state << 8 | byte] = found = (number, tuple(emitted))
        return found

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of one piece; a piece that is a token itself is that token."""
        if (whole := self._ranks.get(piece)) is not None:
            return [whole]
        if len(self._states) > MAX_STATES:
            self._forget()
        state, tokens = 0, []
        for byte in piece:
            state, emitted = self._steps.get(state << 8 | byte) or self._step(state, byte)
            tokens += emitted
        return tokens + [t for _, node, held in self._states[state] if node == 0 for t in held]


class StreamDecoder:
    """Turns token ids into text as they come, holding back unfinished characters."""

    def __init__(self, tokens: dict[int, bytes]):
        self._token = tokens.__getitem__
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self._characters.decode(b"".join(map(self._token, ids)))

    def finish(self) -> str:
        return self._characters.decode(b"", final=True)


class Codec:
    """Encodes whole texts piece by piece, and decodes ids."""

    def __init__(self, content: bytes):
        ranks = parse_ranks(content)
        self._transducer, self._split = MergeTransducer(ranks), regex.compile(SPLIT_PATTERN)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._known: dict[str, bytes] = {}

    def _new(self, piece: str) -> bytes:
        tokens = self._transducer.encode(piece.encode())
        ids = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(piece) <= _LONGEST_KEPT:
            if len(self._known) >= MAX_PIECES:
                self._known.clear()
            self._known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        known, new = self._known.get, self._new
        return b"".join([known(piece) or new(piece) for piece in self._split.findall(text)])

    def decode(self, ids: bytes, block: int = 65_536) -> str:
        stream, numbers = StreamDecoder(self._tokens), np.frombuffer(ids, dtype="<u4")
        return "".join([*(stream.feed(numbers[i : i + block].tolist()) for i in range(0, len(numbers), block)), stream.finish()])


@lru_cache(maxsize=2)
def _codec(content: bytes) -> Codec:
    return Codec(content)


def _read(documents: DataFrame, ranks_path: str):
    with open(ranks_path, "rb") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(documents: DataFrame, ranks_path: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and the ``ids`` of each whole text, as little-endian unsigned 32-bit integers.

    ``ranks_path`` is a rank file that the driver can read.  Strings of special
    tokens are ordinary text.  Null and empty texts have no ids; repeated rows
    are encoded each; other columns are ignored.  With ``decoded``, a column
    ``text`` holds what the ids decode to, made in the same pass.
    """
    ranks = _read(documents, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in slices(batches, "text", _SLICE_BYTES):
            ids = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["text"] = pa.array(map(codec.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary" + ", text string" * decoded)


def decode_documents(encoded: DataFrame, ranks_path: str, block: int = 65_536) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for, decoded in blocks of ids.

    Bytes that are not UTF-8 become replacement characters; null ids give an
    empty text.
    """
    ranks = _read(encoded, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in slices(batches, "ids", _SLICE_BYTES):
            texts = [codec.decode(ids or b"", block) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table, with digests of the ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(load(spark, data_dir, "documents"), path, decoded=True).select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )
