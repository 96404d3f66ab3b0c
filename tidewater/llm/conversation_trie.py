"""Prefix trie of conversations: which opening turns they share, and how often."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import materialize

# A turn on a path: the bytes of its text, and a 128-bit digest of role and text.
TURN = np.dtype([("size", ">u8"), ("high", ">u8"), ("low", ">u8")])

NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODES = (
    "part int, slot bigint, key binary, parent_slot bigint, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, ends_sha256 string"
)


def _path(turns: Column) -> Column:
    """The turns of a conversation as one binary value that sorts by turns."""
    role = lambda turn: F.coalesce(turn["role"], F.lit(""))
    text = lambda turn: F.coalesce(turn["text"], F.lit(""))
    digest = lambda turn: F.substring(F.sha2(F.encode(F.concat(F.octet_length(role(turn)).cast("string"), F.lit(":"), role(turn), text(turn)), "UTF-8"), 256), 1, 32)
    return F.unhex(F.array_join(F.transform(turns, lambda turn: F.concat(F.lpad(F.hex(F.octet_length(text(turn)).cast("bigint")), 16, "0"), digest(turn))), ""))


def _shared(a: bytes | None, b: bytes | None) -> int:
    """Turns that two paths share from the start; -1 if one of them is missing."""
    if a is None or b is None:
        return -1
    x, y = np.frombuffer(a, TURN), np.frombuffer(b, TURN)
    n = min(len(x), len(y))
    different = np.flatnonzero(x[:n] != y[:n])
    return int(different[0]) if len(different) else n


class _Forest:
    """The trie of one sorted run of conversations, whose neighbours lie in other runs.

    Components of conversations are merged along the edges between sorted
    neighbours, those that share most turns first.  A merge at depth d makes a
    branching node there; the path from it down to each merged component is then
    complete and gives one node a turn.  Counts are partial where a node goes on in
    another run: each thing is counted in one run only, so partial counts add up.
    """

    def __init__(self, paths: list[bytes], convs: np.ndarray, before: int, after: int):
        self.turns = np.frombuffer(b"".join(paths), TURN)
        self.size = self.turns["size"].astype(np.int64)
        self.length = np.array([len(p) // TURN.itemsize for p in paths], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.convs, self.before, self.after = convs, before, after
        m = len(paths)
        self.leader = list(range(m))
        # Of each component, kept at its leader, the first of its rows:
        self.bottom = self.length.tolist()
        self.last = list(range(m))
        self.conv = convs.tolist()
        self.node = list(range(m))
        self.children, self.leaves, self.saved = [0] * m, [0] * m, [0] * m
        self.has_child = [False] * m
        self.chains: list[tuple] = []
        self.row_of: dict[int, int] = {}
        self.rows = 0

    def _neighbours(self) -> np.ndarray:
        """Turns shared by each conversation and the next."""
        shared = np.zeros(len(self.length) - 1, dtype=np.int64)
        most = np.minimum(self.length[:-1], self.length[1:])
        active = np.flatnonzero(most > 0)
        depth = 0
        while len(active):
            a, b = self.turns[self.start[active] + depth], self.turns[self.start[active + 1] + depth]
            active = active[(a["low"] == b["low"]) & (a["high"] == b["high"])]
            depth += 1
            shared[active] = depth
            active = active[most[active] > depth]
        return shared

    def _find(self, row: int) -> int:
        while self.leader[row] != row:
            self.leader[row] = row = self.leader[self.leader[row]]
        return row

    def _finish(self, c: int, top: int, parent: int | None) -> tuple[int, int]:
        """Write the nodes of component ``c`` below depth ``top``; returns what its parent adds to its leaves and saved bytes."""
        bottom, last = self.bottom[c], self.last[c]
        n = last - c + 1
        depth = np.arange(top + 1, bottom + 1)
        continued = (depth <= self.before) & (c == 0)
        goes_on = (depth <= self.after) & (last == len(self.length) - 1)
        if not self.has_child[c] and not (bottom <= self.after and last == len(self.length) - 1):
            self.leaves[c] = 1
        size = self.size[self.start[c] + top : self.start[c] + bottom] if top >= 0 else np.concatenate([[0], self.size[self.start[c] : self.start[c] + bottom]])
        saved = self.saved[c] + np.cumsum(((n - ~continued) * size)[::-1])[::-1]
        children = np.append((~continued[1:]).astype(np.int64), self.children[c])
        self.chains.append((c, depth, n, self.conv[c], children, self.leaves[c], saved, continued | goes_on, parent))
        self.rows += len(depth)
        self.row_of[self.node[c]] = self.rows - 1
        return self.leaves[c], int(saved[0])

    def _merge(self, a: int, b: int, depth: int) -> None:
        """Join component ``b`` to ``a``, which lies before it, under a node at ``depth``."""
        node = self.node[a] if self.bottom[a] == depth else len(self.leader) + self.rows
        total = [0, 0, 0]
        has_child = False
        for c in (a, b):
            if self.bottom[c] == depth:
                total = [x + y for x, y in zip(total, (self.children[c], self.leaves[c], self.saved[c]), strict=True)]
                has_child |= self.has_child[c]
            else:
                leaves, saved = self._finish(c, depth, node)
                total = [total[0] + (not (c == 0 and depth + 1 <= self.before)), total[1] + leaves, total[2] + saved]
                has_child = True
        self.leader[b] = a
        self.children[a], self.leaves[a], self.saved[a] = total
        self.has_child[a], self.bottom[a], self.node[a], self.last[a] = has_child, depth, node, self.last[b]
        self.conv[a] = min(self.conv[a], self.conv[b])

    def nodes(self, part: int) -> pa.Table:
        shared = self._neighbours()
        for edge in np.argsort(-shared, kind="stable").tolist():
            self._merge(self._find(edge), self._find(edge + 1), int(shared[edge]))
        self._finish(0, -1, None)
        return self._table(part)

    def _table(self, part: int) -> pa.Table:
        counts = [len(chain[1]) for chain in self.chains]
        spread = lambda at, kind=np.int64: np.repeat(np.array([chain[at] for chain in self.chains], dtype=kind), counts)
        joined = lambda at: np.concatenate([chain[at] for chain in self.chains])
        depth, conv, is_open, first = joined(1), spread(3), joined(7), spread(0)
        above = np.arange(self.rows) - 1
        tops = np.cumsum(counts) - counts
        above[tops] = [-1 if chain[8] is None else self.row_of[chain[8]] for chain in self.chains]
        parent_open = is_open[above] & (above >= 0)
        written, digests, keys, parent_keys = [None] * self.rows, [NO_ENDS] * self.rows, [None] * self.rows, [None] * self.rows
        for chain, row in zip(self.chains, (tops + counts - 1).tolist(), strict=True):
            if self.length[chain[0]] == chain[1][-1]:
                text = self._ends(chain[0], chain[0] + chain[2] - 1)
                if is_open[row]:
                    written[row] = text
                else:
                    digests[row] = hashlib.sha256(text.encode()).hexdigest()
        for row in np.flatnonzero(is_open).tolist():
            keys[row] = self._key(int(first[row]), int(depth[row]))
            if depth[row]:
                parent_keys[row] = self._key(int(first[row]), int(depth[row]) - 1)
        where = lambda mask, values: pa.array(values, pa.int64(), mask=~mask)
        return pa.table(
            {
                "part": pa.array(np.full(self.rows, part), pa.int32()),
                "slot": where(is_open, np.arange(self.rows)),
                "key": pa.array(keys, pa.binary()),
                "parent_slot": where(parent_open, above),
                "parent_key": pa.array(parent_keys, pa.binary()),
                "conv_id": conv,
                "depth": depth,
                "parent_conv_id": where((above >= 0) & ~parent_open, conv[above]),
                "n_convs": spread(2),
                "n_children": joined(4),
                "n_leaves": spread(5),
                "saved_tokens": joined(6),
                "ends": pa.array(written, pa.string()),
                "ends_sha256": pa.array(digests, pa.string()),
            }
        )

    def _ends(self, first: int, last: int) -> str:
        """Conversations that end where the first of these does; they come first among those that pass there."""
        end = first
        while end <= last and self.length[end] == self.length[first]:
            end += 1
        return ",".join(map(str, self.convs[first:end].tolist()))

    def _key(self, row: int, depth: int) -> bytes:
        path = self.turns[self.start[row] : self.start[row] + depth]
        return hashlib.sha256(path.tobytes()).digest()


def _run_forest(run: pa.Table, neighbours: pa.Table) -> pa.Table:
    """The nodes of one run of the sorted conversations."""
    run = run.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    paths = run.column("path").to_pylist()
    before, after = neighbours.column("before")[0].as_py(), neighbours.column("after")[0].as_py()
    forest = _Forest(paths, run.column("conv_id").to_numpy(), _shared(before, paths[0]), _shared(paths[-1], after))
    return forest.nodes(run.column("part")[0].as_py())


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key from its pieces, which come in order; holds one piece at a time."""
    key, digest = None, hashlib.sha256()
    done = lambda: pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for next_key, piece in zip(batch.column("key"), batch.column("ends"), strict=True):
            if next_key.as_py() != key:
                if key is not None:
                    yield done()
                key, digest = next_key.as_py(), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.as_buffer())
    if key is not None:
        yield done()


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct opening of a set of conversations, as the nodes of a trie.

    ``conversations`` needs ``conv_id`` (bigint) and ``turns``, an array of structs
    with ``role`` and ``text``, in order; other columns are ignored.  The first d
    turns of a conversation make a node of depth d, which all conversations that
    start with them share; the root has no turns.  Returns per node ``conv_id`` (its
    smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes below it, itself included), ``saved_tokens`` (bytes
    of text below it, itself included, that need not be processed again for its
    further members) and ``ends_sha256``, a digest of the members that end there.

    Conversations are sorted by digests of their turns and cut into runs.  Each run
    builds its forest from the turns that neighbours share; nodes that reach a
    run's border are then merged with those of other runs.  Text never moves.  A
    very common conversation is spread over many runs, and what its runs say about
    its members is hashed piece by piece.  The turn digests of a single
    conversation (24 bytes each) must fit in one row.

    Null turns count as empty conversations, null roles and texts as empty ones;
    rows without ``conv_id`` are left out, and repeated rows are members each.
    An empty table gives an empty result.
    """
    turns = F.coalesce("turns", F.slice("turns", 1, 0), F.array().cast(conversations.schema["turns"].dataType))
    rows = conversations.where("conv_id IS NOT NULL").select(_path(turns).alias("path"), F.col("conv_id").cast("bigint").alias("conv_id"))
    rows = materialize(rows.repartitionByRange("path", "conv_id").withColumn("part", F.spark_partition_id()), "sorted-conversations")
    # One row for each run.
    borders = rows.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    borders = borders.selectExpr("part", "lag(high) OVER (ORDER BY part) AS before", "lead(low) OVER (ORDER BY part) AS after")
    nodes = materialize(rows.groupBy("part").cogroup(borders.groupBy("part")).applyInArrow(_run_forest, _NODES), "conversation-nodes")

    at_border = nodes.where("key IS NOT NULL")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = at_border.groupBy("key").agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums)
    pieces = at_border.where("ends IS NOT NULL").select("key", "part", "ends").repartition("key").sortWithinPartitions("key", "part")
    merged = materialize(merged.join(pieces.mapInArrow(_hash_ends, "key binary, ends_sha256 string"), "key", "left"), "border-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    border = merged.join(parents, "parent_key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    slots = at_border.select("part", F.col("slot").alias("parent_slot"), F.col("key").alias("parent_key")).join(parents.withColumnRenamed("parent_conv_id", "merged_id"), "parent_key").drop("parent_key")
    inner = nodes.where("key IS NULL").join(slots, ["part", "parent_slot"], "left").withColumn("parent_conv_id", F.coalesce("merged_id", "parent_conv_id"))
    return inner.select(columns).unionByName(border.select(columns))
