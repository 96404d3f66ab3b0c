"""Blocked prefix scans: running values that stay parallel under hot keys.

A running value per key ("after each row, the sum so far") maps to a window
frame ``partitionBy(key).orderBy(seq)``.  Spark evaluates such a window in one
task per key, so a sensor holding a third of all rows would put a third of the
data through one task.  A scan with no key at all (a global watermark) would put
everything through one task.

Instead, rows are cut into *blocks*: contiguous ranges of the order column, each
holding about ``rows_per_block`` rows.  The scan then runs in three parallel
steps:

1. the running value *within* each ``(key, block)``, a window partitioned by
   both, so no task sees more than one block of one key;
2. a summary per ``(key, block)`` (its total, maximum, last value, ...), a
   partial aggregation that shrinks each block to one row;
3. the *carry* of each block, a prefix over the earlier blocks of the same key,
   computed on the summary table, whose size is bounded by the number of blocks
   per key; it is joined back on ``(key, block)`` and combined with step 1.

Only hot keys, those with more rows than a block, are cut into ranges; every
other key keeps all its rows in block 0, where the window alone is exact.  The
join keeps the big side in place: step 1 already hash-partitions the rows by
``(key, block)``, which is the join's own distribution, so only the small carry
table moves.  Keys are wrapped in a struct so that null keys form one group and
match each other in the join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

KEY = "_scan_key"
BLOCK = "_scan_block"

# About a million rows per block: big enough that small tables form one block,
# small enough that a hot key's block fits comfortably in one task.
DEFAULT_ROWS_PER_BLOCK = 1 << 20

# A scan without keys has one carry row per block, broadcast to every task, so
# it can afford small blocks: more parallel tasks for the same rows.
GLOBAL_ROWS_PER_BLOCK = 1 << 16

# At most this many blocks; beyond it blocks grow instead, which keeps the carry
# of a scan without keys small enough to broadcast.
MAX_BLOCKS = 100_000

# A carry table of at most this many rows is broadcast; beyond it, a shuffle join.
BROADCAST_CARRY_ROWS = 200_000


def block_width(
    df: DataFrame, order_col: str, rows_per_block: int, bounds: tuple[int, int, int] | None = None
) -> tuple[int, int, int, int]:
    """Return ``(low, width, n_blocks, count)`` for cutting ``order_col`` into ranges.

    One aggregate over the order column (min, max, count) sizes the ranges so
    that each holds about ``rows_per_block`` rows when the order values are
    spread evenly, as arrival positions are.  Callers that already know
    ``(min, max, count)`` pass them as ``bounds`` and skip that job; values
    outside the bounds still land in a valid (first or last) range.
    """
    if bounds is None:
        row = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
        low, high, count = row[0], row[1], row[2]
    else:
        low, high, count = bounds
    if not count or low is None:
        return 0, 1, 1, 0
    n_blocks = min(MAX_BLOCKS, max(1, -(-count // rows_per_block)))
    width = max(1, -(-(high - low + 1) // n_blocks))
    n_blocks = (high - low) // width + 1
    return low, width, n_blocks, count


class BlockedScan:
    """Running values per key over an order, split into blocks of the first order column.

    ``keys`` may be empty for one global scan.  ``order`` lists the columns that
    order rows within a key; the first one is cut into blocks and must be
    non-null.  The order must be unique within a key for results to be exact.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
        bounds: tuple[int, int, int] | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order)
        low, width, self.n_blocks, count = block_width(df, self.order[0], rows_per_block, bounds)
        key = F.struct(*[F.col(k) for k in self.keys]) if self.keys else F.struct(F.lit(0).alias("all"))
        keyed = df.withColumn(KEY, key)
        last_block = self.n_blocks - 1
        ranges = F.least(F.greatest(F.expr(f"({self.order[0]} - {low}) div {width}"), F.lit(0)), F.lit(last_block)).cast("long")
        if self.keys and self.n_blocks > 1:
            # Only hot keys are cut into ranges; a key with no more rows than a
            # block keeps them all in block 0 and needs no carry.  There are at
            # most count / threshold hot keys, a bound that makes them safe to
            # broadcast.
            threshold = max(rows_per_block, -(-count // self.n_blocks))
            hot = (
                keyed.groupBy(KEY)
                .agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > threshold)
                .select(KEY, F.lit(True).alias("_hot"))
            )
            keyed = keyed.join(F.broadcast(hot), KEY, "left")
            self.df = keyed.withColumn(BLOCK, F.when(F.col("_hot"), ranges).otherwise(F.lit(0).cast("long"))).drop("_hot")
        else:
            self.df = keyed.withColumn(BLOCK, ranges)
        if self.n_blocks == 1:
            # No carry join follows, so partition on the plain key columns, which
            # sort faster than the struct key (string prefixes sort natively).
            part = Window.partitionBy(*(self.keys or [BLOCK])).orderBy(*self.order)
        else:
            # The carry join on (key, block) reuses this partitioning of the big side.
            part = Window.partitionBy(KEY, BLOCK).orderBy(*self.order)
        # Frame of the current row and all earlier rows of its key within the block.
        self.upto: WindowSpec = part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # Frame of the earlier rows only.
        self.before: WindowSpec = part.rowsBetween(Window.unboundedPreceding, -1)
        # Plain ordered partition, for lag and row_number.
        self.ordered: WindowSpec = part

    def summary(self, *aggs: Column, source: DataFrame | None = None) -> DataFrame:
        """One row per ``(key, block)`` with the given aggregates."""
        base = self.df if source is None else source
        return base.groupBy(KEY, BLOCK).agg(*aggs)

    def carry(self, summary: DataFrame, prefix: dict[str, Callable[[WindowSpec], Column]]) -> DataFrame:
        """For each ``(key, block)``, fold the summaries of the key's earlier blocks.

        Each entry of ``prefix`` gets a window over the key's blocks in order,
        framed to the blocks strictly before the current one; a block with no
        earlier block gets the aggregate of an empty frame (usually null).
        """
        earlier = Window.partitionBy(KEY).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        previous = Window.partitionBy(KEY).orderBy(BLOCK)
        cols = []
        for name, fn in prefix.items():
            spec = previous if getattr(fn, "wants_ordered", False) else earlier
            cols.append(fn(spec).alias(name))
        return summary.select(KEY, BLOCK, *cols)

    def attach(self, local: DataFrame, carry: DataFrame) -> DataFrame:
        """Join each row to its block's carry."""
        if not self.keys and self.n_blocks <= BROADCAST_CARRY_ROWS:
            # Without keys the carry has exactly one row per block: a proven bound.
            carry = F.broadcast(carry)
        return local.join(carry, [KEY, BLOCK], "left")

    @property
    def single(self) -> bool:
        """True when every row falls in one block: the within-block values are
        already final and no carry is needed."""
        return self.n_blocks == 1

    def finish(self, df: DataFrame) -> DataFrame:
        return df.drop(KEY, BLOCK)


def ordered(fn: Callable[[WindowSpec], Column]) -> Callable[[WindowSpec], Column]:
    """Mark a carry function that needs the unframed ordered window (for ``lag``)."""
    fn.wants_ordered = True
    return fn


def add_nullable(a: Column, b: Column) -> Column:
    """``a + b`` where a null side counts as absent; null only when both are null."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def global_max_before(
    df: DataFrame,
    value: str,
    order: str,
    out: str,
    inclusive: bool = False,
    rows_per_block: int = GLOBAL_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows earlier in ``order`` (all rows, no key).

    With ``inclusive`` the current row counts too.  Null when no row qualifies.
    This is the event-time high-water mark that watermarks are derived from.
    """
    scan = BlockedScan(df, [], [order], rows_per_block)
    frame = scan.upto if inclusive else scan.before
    local = scan.df.withColumn("_local_max", F.max(value).over(frame))
    if scan.single:
        return scan.finish(local.withColumnRenamed("_local_max", out))
    summary = scan.summary(F.max(value).alias("_block_max"))
    carry = scan.carry(summary, {"_carry_max": lambda w: F.max("_block_max").over(w)})
    joined = scan.attach(local, carry)
    return scan.finish(
        joined.withColumn(out, F.greatest("_local_max", "_carry_max")).drop("_local_max", "_carry_max")
    )


def global_position(
    df: DataFrame, order: str, out: str, rows_per_block: int = GLOBAL_ROWS_PER_BLOCK
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` over the whole table.

    Equals ``row_number()`` over a window ordered by ``order`` without a single
    task doing the numbering.  ``order`` must be unique.
    """
    scan = BlockedScan(df, [], [order], rows_per_block)
    local = scan.df.withColumn("_local_pos", F.row_number().over(scan.ordered))
    if scan.single:
        return scan.finish(local.withColumn(out, F.col("_local_pos").cast("long")).drop("_local_pos"))
    summary = scan.summary(F.count(F.lit(1)).alias("_block_rows"))
    carry = scan.carry(summary, {"_carry_rows": lambda w: F.sum("_block_rows").over(w)})
    joined = scan.attach(local, carry)
    pos = (F.coalesce(F.col("_carry_rows"), F.lit(0)) + F.col("_local_pos")).cast("long")
    return scan.finish(joined.withColumn(out, pos).drop("_local_pos", "_carry_rows"))
