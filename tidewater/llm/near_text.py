"""Near-duplicate documents from bottom-k sketches of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import materialize, rows_at_once, slices, split_by_ids
from tidewater.llm.components import connected_components
from tidewater.sources.tables import load

# Values retained per document: its smallest shingle hashes.
SKETCH_SIZE = 64

# The estimate from two sketches has a standard error of 0.05 at a similarity of
# 0.8, so pairs are dropped only when it lies five errors below the threshold.
ESTIMATE_SLACK = 0.25

# Each inverted list first names three of its documents to compare the others with:
# the smallest, the largest, and the smallest after flipping these bits.  Lists of
# up to three documents are then compared whole.
_FLIPS = (0, -1, 0x2545F4914F6CDD1D)

# Longer lists are compared in blocks of about this many documents and shingles.
BLOCK_ROWS = 1_000
BLOCK_SHINGLES = 500_000
_COLUMNS = 2_048

# Texts are hashed this many rows and bytes at a time; hashing takes many times their size.
_SLICE_ROWS, _SLICE_BYTES = 1_000, 2_000_000
_MIX_A, _MIX_B = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _MIX_A
    x = (x ^ (x >> np.uint64(33))) * _MIX_B
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``words`` words.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text of fewer words is one shingle; a null or blank text has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    parts = split.flatten().dictionary_encode()
    of = np.array([xxhash.xxh3_64_intdigest(w) for w in parts.dictionary.to_pylist()], dtype=np.uint64)
    codes = parts.indices.to_numpy()
    filled = pc.greater(pc.binary_length(parts.dictionary), 0).to_numpy(zero_copy_only=False)[codes]
    owner = np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))[filled]
    hashes = of[codes[filled]]
    ends = np.searchsorted(owner, np.arange(len(split)), side="right")
    starts = np.concatenate([[0], ends[:-1]])
    end_of = ends[owner]
    at = np.arange(len(hashes))
    shingles = np.zeros(len(hashes), dtype=np.uint64)
    for step in range(words):
        inside = at + step < end_of
        word = np.where(inside, hashes[np.minimum(at + step, len(hashes) - 1)], np.uint64(step)) if len(hashes) else hashes
        shingles = _mix(shingles + word)
    signed = shingles.view(np.int64)  # ordered as Spark orders bigint
    return [np.unique(signed[a : max(a + 1, b - words + 1)]) if b > a else signed[:0] for a, b in zip(starts, ends, strict=True)]


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([s[:SKETCH_SIZE] for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_key", "sketch"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, set_key binary, sketch array<bigint>")


def _runs(length: int) -> Column:
    """Hashes of every ``length`` neighbours among the retained values."""
    def at(i: Column) -> Column:
        return F.xxhash64(F.lit(length), *[F.get("sketch", i + j) for j in range(length)])

    return F.transform(F.sequence(F.lit(0), F.size("sketch") - length), at)


def _inverted_lists(sets: DataFrame, *columns: str) -> DataFrame:
    """``(run, doc)`` and further ``columns``: documents under each run of neighbouring retained values.

    Two sets with a similarity of 0.8 or more differ in at most a fifth of their
    union.  Those few values cut the shared ones, in hash order, into so few
    stretches that one of them holds four values (three where the union has at
    most 15, two where it has 5).  Lists under such runs stay short where lists
    under single common shingles would hold most documents.
    """
    n = F.col("n_shingles")
    none = F.array().cast("array<bigint>")
    runs = F.concat(
        F.when(n.between(4, 5), _runs(2)).otherwise(none),
        F.when(n.between(5, 15), _runs(3)).otherwise(none),
        F.when(n >= 13, _runs(4)).otherwise(none),
    )
    return sets.select(F.explode(runs).alias("run"), "doc", *columns)


def _named(lists: DataFrame) -> DataFrame:
    """Each list that holds several documents, with their number ``n`` and those that it names.

    Most lists hold one document.  The others are written, so that their rows can be
    told from the rest before anything is moved.
    """
    named = lists.groupBy("run").agg(F.count("*").alias("n"), *[F.min(F.col("doc").bitwiseXOR(F.lit(m))).alias(f"m{i}") for i, m in enumerate(_FLIPS)])
    named = named.select("run", "n", F.array(*[F.col(f"m{i}").bitwiseXOR(F.lit(m)) for i, m in enumerate(_FLIPS)]).alias("named"))
    return materialize(named.where(F.array_min("named") < F.array_max("named")), "named")


def _shared(lists: DataFrame, named: DataFrame) -> DataFrame:
    """The rows of ``lists`` whose list is in ``named``, and a few others."""
    return split_by_ids(lists, "run", named.select("run"))[1]


def _candidates(lists: DataFrame, named: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of a document and one that its list names."""
    pairs = _shared(lists, named).join(named, "run").select("doc", F.explode("named").alias("other")).where("doc != other")
    return pairs.select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()


def _estimated(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Keep pairs whose union sketch puts them near the threshold or above."""
    side = sets.select("doc", "sketch", "n_shingles")
    both = pairs.join(side.toDF("a", "sa", "na"), "a").where("na > 0").join(side.toDF("b", "sb", "nb"), "b")
    both = both.where((F.least("na", "nb") >= threshold * F.greatest("na", "nb")))
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH_SIZE)
    both = both.select("a", "b", "sa", "sb", union.alias("u"))
    share = F.size(F.array_intersect(F.array_intersect("u", "sa"), "sb")) / F.size("u")
    return both.select("a", "b", share.alias("estimate")).where(F.col("estimate") >= threshold - ESTIMATE_SLACK)


def _whole_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``doc`` and all ``shingles`` of the documents whose ``doc`` is in ``wanted``, and of a few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            sets = pa.array(shingle_sets(batch.column("text"), words), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], names=["doc", "shingles"])

    _, texts = split_by_ids(documents.select("doc_id", "text"), "doc_id", wanted.select("doc").distinct())
    with rows_at_once(documents.sparkSession, _SLICE_ROWS):
        return materialize(texts.mapInArrow(run, "doc bigint, shingles array<bigint>"), "shingle-sets")


def _confirmed(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    full = _whole_sets(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc")), words)
    both = pairs.join(full.toDF("a", "sa"), "a").join(full.toDF("b", "sb"), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


def _open_blocks(sets: DataFrame, named: DataFrame | None = None) -> DataFrame:
    """Documents of the lists that still hold several components, by pairs of blocks.

    ``sets`` has the ``component`` of each document so far.  Copies share many lists
    with nearly the same documents.  Lists are therefore merged where the same
    document, the ``anchor``, has the smallest hash of all in them: the more two
    lists have in common, the likelier they are merged, and a document is in at most
    as many merged lists as before.  Every two documents of a list meet in the one
    group ``(anchor, first, second)`` of their blocks.  ``named`` has the lists of
    several documents where they are known, so that others need not be moved.
    """
    lists, is_long = _inverted_lists(sets, "component", "n_shingles"), F.col("n") > len(_FLIPS)
    if named is not None:
        lists = _shared(lists, named.where(is_long))
    found = lists.groupBy("run").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.xxhash64("doc", "n_shingles")).alias("anchor")
    )
    several = materialize(found.where(is_long & (F.col("low") < F.col("high"))).select("run", "anchor"), "open-lists")
    merged = materialize(lists.join(several, "run").select("anchor", "doc", "component", "n_shingles").distinct(), "merged-lists")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    cut = merged.join(materialize(merged.groupBy("anchor").agg(blocks.alias("blocks")), "blocks"), "anchor")
    cut = cut.withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return cut.select("anchor", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "doc", "component", "n_shingles")


def shared_values(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = holders > 1
    owner, code = owner[several[code]], (np.cumsum(several) - 1)[code[several[code]]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(several.sum()), _COLUMNS):
        a, b = np.searchsorted(code, [start, start + _COLUMNS])
        held = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        held[owner[a:b], code[a:b] - start] = 1
        shared += held @ held.T
    return shared


def _apart(rows: pd.DataFrame) -> np.ndarray:
    """Pairs of a group that are not in one component yet and that no other group of the list compares."""
    component, block = rows["component"].to_numpy(), rows["block"].to_numpy()
    apart = component[:, None] != component[None, :]
    if rows["first"].iat[0] != rows["second"].iat[0]:
        apart &= block[:, None] != block[None, :]
    return apart


def _promising(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """The documents of a group whose sketch comes near that of another one.

    Shared retained values are at least those that the union sketch counts, so
    this keeps every pair that the estimate from the union sketch would keep.
    """
    shared = shared_values(rows["sketch"].to_list())
    kept, size = rows["sketch"].str.len().to_numpy(), rows["n_shingles"].to_numpy()
    union = np.minimum(SKETCH_SIZE, kept[:, None] + kept[None, :] - shared)
    near = _apart(rows) & (shared >= (threshold - ESTIMATE_SLACK) * union)
    near &= np.minimum(size[:, None], size[None, :]) >= threshold * np.maximum(size[:, None], size[None, :])
    return rows.loc[near.any(axis=1), ["anchor", "first", "second", "block", "doc", "component"]]


def _joined(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between components of a group, from whole shingle sets; one for each document at most."""
    shared = shared_values(rows["shingles"].to_list())
    size = rows["shingles"].str.len().to_numpy()
    linked = _apart(rows) & (100 * shared >= percent * (size[:, None] + size[None, :] - shared))
    root = np.arange(len(rows))
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], len(rows)).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    component = rows["component"].to_numpy()
    return pd.DataFrame({"a": component, "b": component[root]})[component != component[root]].drop_duplicates()


def _links_between(sets: DataFrame, named: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join components, from comparing all documents of each list."""
    group = ["anchor", "first", "second"]
    placed = _open_blocks(sets, named).join(sets.select("doc", "n_shingles", "sketch"), ["doc", "n_shingles"])
    near = placed.groupBy(group).applyInPandas(
        lambda rows: _promising(rows, percent / 100), "anchor bigint, first int, second int, block int, doc bigint, component bigint"
    )
    near = materialize(near, "promising")
    full = near.join(_whole_sets(documents, near, words), "doc")
    return materialize(full.groupBy(group).applyInPandas(lambda rows: _joined(rows, percent), "a bigint, b bigint"), "joined")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose texts share most of their word shingles.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are linked when their sets of ``words``-word shingles share at
    least ``percent`` percent of their union (80 or more).  Returns, per row,
    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the smallest
    ``doc_id`` that links reach) and ``kept`` (whether that is the row itself).

    Documents with equal sets are one entry from the start.  Each entry keeps its
    smallest shingle hashes; inverted lists of neighbouring retained values find
    candidates, the union of two sketches estimates their similarity, and the
    whole sets decide.  Every list first compares its documents with three of its
    own, which joins most copies at little cost.  Where a longer list still holds
    several components, all its documents are compared, in blocks inside tasks
    that return links between components and never all pairs.

    Null and blank texts have no shingles and link with nothing.  Rows that
    repeat a ``doc_id`` are treated alike; a null ``doc_id`` is never linked and
    has a null component.  An empty table gives an empty result.
    """
    if percent < 80:
        raise ValueError("inverted lists are complete for a similarity of 80 percent or more")
    with rows_at_once(documents.sparkSession, _SLICE_ROWS):
        sketches = materialize(_sketches(documents, words), "sketches")
    copies = materialize(sketches.groupBy("set_key").agg(F.min("doc_id").alias("doc"), F.count("*").alias("n")).dropna(), "equal-sets")
    # Only documents with a copy need to be looked up among those that stand for their set.
    alone, others = split_by_ids(sketches.withColumnRenamed("doc_id", "doc").dropna(subset=["doc", "set_key"]), "set_key", copies.where("n > 1").select("set_key"))
    sets = materialize(alone.union(others.join(copies.select(F.col("doc").alias("first")), F.col("doc") == F.col("first"), "left_semi")), "distinct-sets")
    lists = _inverted_lists(sets)
    named = _named(lists)
    pairs = materialize(_estimated(_candidates(lists, named), sets, percent / 100), "candidates")
    groups = connected_components(_confirmed(pairs, documents, words, percent))
    placed = sets.join(groups, F.col("doc") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc")).drop("node")
    placed = materialize(placed.dropDuplicates(["doc", "set_key"]), "first-components")
    merged = connected_components(_links_between(placed, named, documents, words, percent)).toDF("component", "whole")
    entries = copies.join(groups, F.col("doc") == F.col("node"), "left").select("set_key", F.coalesce("component", "doc").alias("component"))
    entries = entries.join(merged, "component", "left").select("set_key", F.coalesce("whole", "component").alias("component"))
    found = sketches.select("doc_id", "n_shingles", "set_key").join(entries, "set_key", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table by two-word shingles."""
    return near_duplicates(load(spark, data_dir, "documents"), words=2)
