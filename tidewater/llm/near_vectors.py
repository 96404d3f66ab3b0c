"""Near-duplicate vectors found with a forest of random-projection trees."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import materialize
from tidewater.llm.components import connected_components
from tidewater.sources.tables import load

# Vectors used to place the splits; every vector is then sent through the trees.
SAMPLE_ROWS = 20_000
TREES = 10
# Nodes expected to hold fewer vectors than this are compared, not split.
LEAF_ROWS = 400
# Larger leaves, such as dense clusters, are compared in blocks of about this size.
BLOCK_ROWS = 1_000

# Half the width, around a split, of the strip that goes to both sides.  A pair
# at the threshold differs by about 0.37 / sqrt(dimensions) along a random
# direction, so this loses about one such pair in thirty at each split.
_SPILL = 0.16
_SMALLEST_SAMPLE = 8


@dataclass
class Split:
    direction: np.ndarray
    middle: float
    spill: float
    low: Split | int
    high: Split | int

    def sides(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = unit @ self.direction - self.middle
        return at <= self.spill, at >= -self.spill


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest  # squares of extreme components stay finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Forest:
    """Trees of random splits; each set of comparable vectors has its own."""

    def __init__(self, seed: int = 1):
        self._random = np.random.default_rng(seed)
        self._leaves = 0
        self._trees: dict[tuple[int, int], list[Split | int]] = {}

    def fit(self, key: tuple[int, int], unit: np.ndarray, share: float) -> None:
        """Grow trees from a sample that holds ``share`` of the vectors under ``key``."""
        trees = TREES if len(unit) / share > LEAF_ROWS else 1
        self._trees[key] = [self._grow(unit, share) for _ in range(trees)]

    def _grow(self, unit: np.ndarray, share: float) -> Split | int:
        if len(unit) / share > LEAF_ROWS and len(unit) >= _SMALLEST_SAMPLE:
            direction = self._random.standard_normal(unit.shape[1])
            direction /= np.linalg.norm(direction)
            split = Split(direction, float(np.median(unit @ direction)), _SPILL / np.sqrt(unit.shape[1]), 0, 0)
            low, high = split.sides(unit)
            if max(low.sum(), high.sum()) < 0.9 * len(unit):
                split.low, split.high = self._grow(unit[low], share), self._grow(unit[high], share)
                return split
        self._leaves += 1
        return self._leaves

    def leaves(self, key: tuple[int, int], unit: np.ndarray) -> list[list[int]]:
        """The leaves that each vector reaches, in ascending order; 0 is the leaf of sets not in the sample."""
        found: list[list[int]] = [[] for _ in unit]

        def send(node: Split | int, rows: np.ndarray) -> None:
            if isinstance(node, Split):
                low, high = node.sides(unit[rows])
                send(node.low, rows[low])
                send(node.high, rows[high])
            else:
                for row in rows:
                    found[row].append(node)

        for tree in self._trees.get(key, [0]):
            send(tree, np.arange(len(unit)))
        return found


def _comparable(vectors: DataFrame) -> DataFrame:
    """One row per distinct vector: its smallest id and the number of its copies."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & ~broken & F.exists("embedding", lambda x: x != 0))
    return usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies")).where("vec IS NOT NULL")


def _fit(distinct: DataFrame) -> Forest:
    share = min(1.0, SAMPLE_ROWS / max(1, distinct.count()))
    chosen = distinct if share == 1.0 else distinct.sample(share, seed=1)
    sample = defaultdict(list)
    for row in chosen.select("label", "embedding").collect():  # about SAMPLE_ROWS rows
        sample[row.label, len(row.embedding)].append(row.embedding)
    forest = Forest()
    for key in sorted(sample):
        forest.fit(key, _unit(np.array(sample[key], dtype=np.float64)), share)
    return forest


def _placed(distinct: DataFrame, forest: Forest) -> DataFrame:
    trees = distinct.sparkSession.sparkContext.broadcast(forest)  # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, labels = batch.column("embedding").to_pylist(), batch.column("label").to_pylist()
            rows = defaultdict(list)
            for row, key in enumerate(zip(labels, map(len, vectors), strict=True)):
                rows[key].append(row)
            leaves: list = [None] * batch.num_rows
            for key, members in rows.items():
                found = trees.value.leaves(key, _unit(np.array([vectors[r] for r in members], dtype=np.float64)))
                for row, reached in zip(members, found, strict=True):
                    leaves[row] = reached
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in distinct.schema.fields)
    return distinct.mapInArrow(run, f"{fields}, leaves array<bigint>")


def _links_in_block(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the vectors of one leaf, or between two blocks of a large one.

    A pair may meet in several leaves; it counts in the first leaf they share.
    """
    rows = rows.sort_values("vec", ignore_index=True)
    unit = _unit(np.stack(rows["embedding"]).astype(np.float64))
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    block = rows["block"].to_numpy()
    if rows["first"].iat[0] != rows["second"].iat[0]:
        linked &= block[:, None] != block[None, :]
    alone = ~linked.any(axis=1)
    rows, linked = rows[~alone], linked[~alone][:, ~alone]
    if rows.empty:
        return pd.DataFrame({"vec": [], "n_links": [], "root": []}).astype("int64")
    leaf = rows["leaf"].iat[0]
    earlier = [[x for x in leaves if x < leaf] for leaves in rows["leaves"]]
    names = {x: i for i, x in enumerate(sorted({x for leaves in earlier for x in leaves}))}
    seen = np.zeros((len(rows), len(names)), dtype=np.float32)
    for row, leaves in enumerate(earlier):
        seen[row, [names[x] for x in leaves]] = 1
    counted = linked & (seen @ seen.T == 0)
    root = np.arange(len(rows))
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], len(rows)).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    ids = rows["vec"].to_numpy()
    return pd.DataFrame({"vec": ids, "n_links": counted @ rows["copies"].to_numpy(), "root": ids[root]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is ``threshold`` or more.

    ``vectors`` needs ``vec_id``, ``embedding`` (an array of floats) and
    ``label``; other columns are ignored.  Returns one row per input row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest ``vec_id`` that links reach) and ``kept`` (whether that is the row).

    Equal vectors are compared once.  Recursive random splits send near vectors
    to the same leaf, vectors near a split to both sides, and ten trees make up
    for pairs that one separates; vectors are compared within leaves only, in
    double precision.  Leaves report link counts and one link per vector, never
    all pairs.

    Vectors that are null, zero, or hold null or non-finite components, and rows
    without a label, link with nothing, as do vectors of different lengths.
    Repeated rows link with each other.  An empty table gives an empty result.
    """
    columns = vectors.select("vec_id", "embedding", "label")
    distinct = materialize(_comparable(columns), "distinct-vectors")
    placed = materialize(_placed(distinct, _fit(distinct)), "placed-vectors")
    in_leaf = placed.withColumn("leaf", F.explode("leaves"))
    group = ["label", "leaf"]
    sizes = in_leaf.groupBy(group).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    cut = in_leaf.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("vec"), "blocks").cast("int"))
    paired = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
    paired = paired.withColumn("length", F.size("embedding")).drop("other", "blocks")
    links = paired.groupBy(*group, "length", "first", "second").applyInPandas(lambda rows: _links_in_block(rows, threshold), "vec bigint, n_links bigint, root bigint")
    links = materialize(links, "vector-links")
    groups = connected_components(links.select("vec", "root"))
    counts = links.groupBy("vec").agg(F.sum("n_links").alias("others"))
    known = distinct.join(counts, "vec", "left").join(groups, F.col("vec") == F.col("node"), "left")
    known = known.select("label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "vec").alias("component"))
    component = F.coalesce("component", "vec_id")
    return columns.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_duplicate_vectors(load(spark, data_dir, "embeddings"))
