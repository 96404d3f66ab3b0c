"""Word groups that occur together far more often than their parts would by chance."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import materialize, rows_at_once, slices
from tidewater.sources.tables import load

LONGEST = 5

# Text tokenised at a time; one block of words each.
_BLOCK_BYTES = 4_000_000

# Fingerprints are counted by their first half, which is more than a filter looks at;
# the other half would only make the shuffled counts larger.
_COUNTED = np.uint64(0xFFFFFFFF00000000)

# A fingerprint filter takes 32 bits for each frequent phrase, and this many at most.
_FILTER_BITS = 30

# A-Z to lower case, marks that end a piece of text to full stops, tabs to spaces.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b",;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9 + b" ")

_BASE = 0x9E3779B97F4A7C15
_BLOCKS = "lang string, n_words bigint, words array<string>, hashes binary, ids binary"


def _block(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """The words of some texts of one language, with a full stop between pieces."""
    text = b".".join(texts).translate(_FOLD).replace(b".", b" . ")
    found = pc.ascii_split_whitespace(pa.array([text], pa.large_binary()).cast(pa.large_string())).flatten().dictionary_encode()
    words, ids = found.dictionary, found.indices.to_numpy()
    seed = xxhash.xxh32_intdigest(lang)
    # Full stops, and the empty strings that the split leaves at either end, are no words.
    hashes = np.fromiter((0 if w in ("", ".") else xxhash.xxh3_64_intdigest(w, seed=seed) | 1 for w in words.to_pylist()), np.uint64, len(words))
    n_words = int(np.count_nonzero(hashes[ids]))
    row = {"lang": [lang], "n_words": [n_words], "words": [words.to_pylist()], "hashes": [hashes.tobytes()], "ids": [ids.astype(np.uint32).tobytes()]}
    return pa.RecordBatch.from_pydict(row, pa.schema([("lang", pa.string()), ("n_words", pa.int64()), ("words", pa.list_(pa.string())), ("hashes", pa.binary()), ("ids", pa.binary())]))


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[bytes]] = {}
    size = 0
    for part in slices(batches, "text", _BLOCK_BYTES):
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").cast(pa.binary()).to_pylist(), strict=True):
            held.setdefault(lang, []).append(text)
            size += len(text)
        if size >= _BLOCK_BYTES:
            yield from (_block(*item) for item in held.items())
            held, size = {}, 0
    yield from (_block(*item) for item in held.items())


class _Words:
    """The words of a block, and fingerprints of every run of n of them.

    The fingerprint of words i to i + n - 1 is a polynomial in their hashes modulo
    2^64.  Prefix sums of the terms give it for all places at once.
    """

    def __init__(self, hashes: bytes, ids: bytes):
        self.ids = np.frombuffer(ids, np.uint32)
        terms = np.frombuffer(hashes, np.uint64)[self.ids]
        self.is_word = terms != 0
        self.powers = _powers(_BASE, len(terms) + LONGEST)
        self.prefix = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms * _powers(pow(_BASE, -1, 1 << 64), len(terms)), out=self.prefix[1:])

    def fingerprints(self, n: int, at: np.ndarray) -> np.ndarray:
        return (self.prefix[at + n] - self.prefix[at]) * self.powers[at + n - 1]

    def places(self, n: int) -> np.ndarray:
        """Where n words stand in one piece of text."""
        whole = self.is_word[: max(len(self.ids) - n + 1, 0)].copy()
        for k in range(1, n):
            whole &= self.is_word[k : k + len(whole)]
        return np.flatnonzero(whole)

    def candidates(self, n: int, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places of n words whose first and last n - 1 are frequent, and the fingerprints there.

        The last filter may be for n words itself.
        """
        at = self.places(n)
        if n > 1:
            at = at[_passes(filters[n - 2], self.fingerprints(n - 1, at))]
            at = at[_passes(filters[n - 2], self.fingerprints(n - 1, at + 1))]
        fingerprints = self.fingerprints(n, at)
        if len(filters) >= n:
            frequent = _passes(filters[n - 1], fingerprints)
            at, fingerprints = at[frequent], fingerprints[frequent]
        return at, fingerprints

    def phrases(self, n: int, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """A pointer to one occurrence of each frequent phrase, and its count in this block.

        Every other occurrence is compared with it word by word, so phrases that
        share a fingerprint are told apart.
        """
        at, fingerprints = self.candidates(n, filters)
        _, first, which, times = np.unique(fingerprints, return_index=True, return_inverse=True, return_counts=True)
        if any((self.ids[at + k] != self.ids[at[first][which] + k]).any() for k in range(n)):
            _, first, times = np.unique(self.ids[at[:, None] + np.arange(n)], axis=0, return_index=True, return_counts=True)
        return at[first], times


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _passes(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Whether a filter has the bit that the first bits of each fingerprint name."""
    slot = fingerprints >> np.uint64(64 - (len(bits).bit_length() + 5))
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _counter(n: int, filters: Broadcast) -> Callable:
    """Counts the fingerprints of each block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, ids in zip(batch.column("hashes"), batch.column("ids"), strict=True):
                _, fingerprints = _Words(hashes.as_py(), ids.as_py()).candidates(n, filters.value)
                found, times = np.unique(fingerprints & _COUNTED, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times, pa.int64())], ["fingerprint", "times"])

    return count


def _reader(filters: Broadcast) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lang, hashes, ids = (batch.column(c)[i].as_py() for c in ("lang", "hashes", "ids"))
                words, block = batch.column("words")[i].values, _Words(hashes, ids)
                for n in range(1, LONGEST + 1):
                    at, times = block.phrases(n, filters.value)
                    text = pc.binary_join_element_wise(*[words.take(pa.array(block.ids[at + k])) for k in range(n)], " ")
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(at), pa.string()), "phrase": text, "size": pa.array(np.full(len(at), n, np.int32)), "times": times})

    return read


def _filter(frequent: DataFrame) -> np.ndarray:
    """A bit for each frequent fingerprint, found by its first bits; rare ones may share it."""
    width = min(max(frequent.count().bit_length() + 5, 6), _FILTER_BITS)
    slot = F.shiftrightunsigned("fingerprint", 64 - width)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - width}) & 63 as int))")
    found = frequent.groupBy(F.shiftrightunsigned(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (width - 6), np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def frequent_phrases(blocks: DataFrame, min_count: int) -> DataFrame:
    """Phrases of 1 to 5 words that a language's texts hold ``min_count`` times or more.

    A phrase can only be frequent if the phrases of one word less inside it are, so
    longer fingerprints are counted only where shorter ones passed.  What passed is
    told to all tasks by bits, at most 128 MB for any input; where rare phrases share
    a bit with frequent ones, more is counted but nothing is lost.  Only phrases
    that pass are read as text, and their counts are added up by text.
    """
    spark = blocks.sparkSession
    filters: list[np.ndarray] = []
    for n in range(1, LONGEST + 1):
        known = spark.sparkContext.broadcast(filters)
        counts = blocks.select("hashes", "ids").mapInArrow(_counter(n, known), "fingerprint bigint, times bigint")
        frequent = counts.groupBy("fingerprint").agg(F.sum("times").alias("times")).where(F.col("times") >= min_count).select("fingerprint")
        filters = [*filters, _filter(materialize(frequent, "frequent-fingerprints"))]
    counted = blocks.mapInArrow(_reader(spark.sparkContext.broadcast(filters)), "lang string, phrase string, size int, times bigint")
    phrases = counted.groupBy("lang", "phrase", "size").agg(F.sum("times").alias("a")).where(F.col("a") >= min_count)
    return materialize(phrases, "frequent-phrases")


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its lowest-scoring cut."""
    cut = phrases.where("size > 1").withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).withColumn("words", F.split("phrase", " "))
    cut = cut.select("lang", "phrase", "size", "a", "k", F.expr("concat_ws(' ', slice(words, 1, k))").alias("head"), F.expr("concat_ws(' ', slice(words, k + 1, size))").alias("tail"))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    score = F.expr("cast(1000 * cast(a as decimal(16,0)) * cast(n as decimal(18,0)) as decimal(38,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cut.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang").withColumn("score", score)
    return scored.groupBy("lang", "phrase", "size", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "size", "a", "n", "cut.score", "cut.l", "cut.r")


def collocations(documents: DataFrame, min_count: int = 100, top: int = 2_000) -> DataFrame:
    """The phrases of each language whose words belong together most.

    ``documents`` needs ``text`` and ``lang``; other columns are ignored.  Texts are
    put in lower case (A-Z only) and cut into pieces at ``.,;:!?`` and line ends;
    words stand between spaces and tabs.  Candidates are phrases of 2 to 5 words in
    one piece that occur ``min_count`` times or more.  With a occurrences of the
    phrase, l and r of its parts before and after a cut, and n words in the language,
    a cut scores floor(1000 * a * n / (l * r)), and the lowest-scoring cut counts.  A
    phrase that occurs only inside a longer candidate is dropped.

    Returns the ``top`` phrases per language: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n``, ``score``.  Ties go to the more frequent phrase, then to the
    first in byte order.  A null language is ``und``, a null text is empty; repeated
    rows count each time; an empty table gives an empty result.
    """
    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    with rows_at_once(documents.sparkSession, 1_000):
        blocks = materialize(rows.mapInArrow(_tokenize, _BLOCKS), "words")
    with rows_at_once(blocks.sparkSession, 2):
        phrases = frequent_phrases(blocks, min_count)
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    # A phrase is as frequent as a longer one around it only if all between them are,
    # so those with one word more tell.
    longer = phrases.where("size > 2").withColumn("words", F.split("phrase", " "))
    inside = longer.select("lang", "a", F.explode(F.expr("array(concat_ws(' ', slice(words, 1, size - 1)), concat_ws(' ', slice(words, 2, size - 1)))")).alias("phrase")).distinct()
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = _scored(phrases, totals).join(inside, ["lang", "phrase", "a"], "left_anti").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of every language in the whole ``documents`` table."""
    return collocations(load(spark, data_dir, "documents"))
