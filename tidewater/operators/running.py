"""Keyed running aggregates: one output row per input row, in arrival order.

After each reading, the value so far for its key: sum, minimum, maximum, the row
holding the minimum or maximum, a left fold, a mean, the top k values, a
level-to-count map, the previous level.  All of them run on the blocked scan of
``tidewater.operators.scan``: a window per ``(key, block)`` plus a carry from the
key's earlier blocks, so a hot key never lands in one task.

Keys compare as exact values, and null keys form one group.  The order column
(``seq`` by default) must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.scan import (
    BLOCK,
    DEFAULT_ROWS_PER_BLOCK,
    KEY,
    BlockedScan,
    add_nullable,
    ordered,
)


@dataclass
class Fold:
    """One running value: how to compute it within a block, summarise a block,
    fold the earlier blocks' summaries, and combine that carry with the local value."""

    name: str
    local: Callable[[BlockedScan], Column]
    block: Callable[[BlockedScan], Column] | None
    prefix: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    needs_lag: bool = False
    # With ``block`` None, a block's summary is read at the block's last row of
    # the window output, which is already partitioned and sorted by
    # (key, block, order): no second scan, shuffle or sort.  It is the running
    # value itself, or ``summary_local`` (another window column) when given.
    summary_local: Callable[[BlockedScan], Column] | None = None


def run_folds(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Sequence[Fold],
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    bounds: tuple[int, int, int] | None = None,
) -> DataFrame:
    """Add one column per fold, named ``fold.name``, holding the running value.
    ``bounds`` (min, max, count of the first order column), when known, saves
    the sizing job."""
    scan = BlockedScan(df, keys, order, rows_per_block, bounds)
    local = scan.df.select(
        "*",
        *[f.local(scan).alias(f"_l_{f.name}") for f in folds],
        *[f.summary_local(scan).alias(f"_s_{f.name}") for f in folds if f.summary_local is not None],
    )
    if scan.single:
        # One block: the local values are final; combine each with an empty carry.
        out = local.select(
            "*",
            *[
                f.combine(F.lit(None).cast(local.schema[f"_l_{f.name}"].dataType), F.col(f"_l_{f.name}")).alias(f.name)
                for f in folds
            ],
        )
        return scan.finish(out.drop(*[f"_l_{f.name}" for f in folds], *[f"_s_{f.name}" for f in folds]))
    order_key = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    from_source = [f for f in folds if f.block is not None]
    from_local = [f for f in folds if f.block is None]
    summary = None
    if from_source:
        summary = scan.summary(*[f.block(scan).alias(f"_b_{f.name}") for f in from_source])
    if from_local:
        aggs = [
            F.max_by(f"_s_{f.name}" if f.summary_local is not None else f"_l_{f.name}", order_key).alias(f"_b_{f.name}")
            for f in from_local
        ]
        last = local.groupBy(KEY, BLOCK).agg(*aggs)
        summary = last if summary is None else summary.join(last, [KEY, BLOCK])
    prefix = {}
    for f in folds:
        fn = (lambda w, f=f: f.prefix(f"_b_{f.name}", w))
        prefix[f"_c_{f.name}"] = ordered(fn) if f.needs_lag else fn
    carry = scan.carry(summary, prefix)
    joined = scan.attach(local, carry)
    out = joined.select(
        "*", *[f.combine(F.col(f"_c_{f.name}"), F.col(f"_l_{f.name}")).alias(f.name) for f in folds]
    )
    temp = [c for f in folds for c in (f"_l_{f.name}", f"_c_{f.name}", f"_s_{f.name}")]
    return scan.finish(out.drop(*temp))


# ---------------------------------------------------------------------------
# Fold builders


def fold_sum(name: str, value: Column) -> Fold:
    """Running sum of non-null values; null while none."""
    return Fold(
        name,
        local=lambda s: F.sum(value).over(s.upto),
        block=lambda s: F.sum(value),
        prefix=lambda b, w: F.sum(b).over(w),
        combine=add_nullable,
    )


def fold_exact_sum(name: str, value: Column, result: str) -> Fold:
    """Running sum of non-null whole numbers, added up in 38 digits and returned as
    type ``result``: null while there is no value, and after any row where the sum is
    outside that type's range."""
    exact = value.cast("decimal(28,0)")
    return Fold(
        name,
        local=lambda s: F.sum(exact).over(s.upto),
        block=lambda s: F.sum(exact),
        prefix=lambda b, w: F.sum(F.col(b).cast("decimal(28,0)")).over(w),
        combine=lambda c, l: add_nullable(c, l).try_cast(result),
    )


def fold_count(name: str, value: Column | None = None) -> Fold:
    """Running count of rows (or of non-null ``value``)."""
    counted = F.lit(1) if value is None else value
    return Fold(
        name,
        local=lambda s: F.count(counted).over(s.upto),
        block=lambda s: F.count(counted),
        prefix=lambda b, w: F.sum(b).over(w),
        combine=lambda c, l: F.coalesce(c, F.lit(0)) + l,
    )


def fold_min(name: str, value: Column) -> Fold:
    """Running minimum, ignoring nulls.  Works for structs too (field by field)."""
    return Fold(
        name,
        local=lambda s: F.min(value).over(s.upto),
        block=None,
        prefix=lambda b, w: F.min(b).over(w),
        combine=lambda c, l: F.least(c, l),
    )


def fold_max(name: str, value: Column) -> Fold:
    """Running maximum, ignoring nulls.  Works for structs too (field by field)."""
    return Fold(
        name,
        local=lambda s: F.max(value).over(s.upto),
        block=None,
        prefix=lambda b, w: F.max(b).over(w),
        combine=lambda c, l: F.greatest(c, l),
    )


def fold_first(name: str, value: Column, order_col: str) -> Fold:
    """The key's first value by order; ``value`` must be non-null."""
    return Fold(
        name,
        local=lambda s: F.first(value).over(s.upto),
        block=lambda s: F.min_by(value, F.col(order_col)),
        prefix=lambda b, w: F.first(b).over(w),
        combine=lambda c, l: F.coalesce(c, l),
    )


def fold_last_non_null_before(name: str, value: Column, order_col: str) -> Fold:
    """The last non-null value among the key's strictly earlier rows."""
    return Fold(
        name,
        local=lambda s: F.last(value, ignorenulls=True).over(s.before),
        block=lambda s: F.max_by(value, F.when(value.isNotNull(), F.col(order_col))),
        prefix=lambda b, w: F.last(b, ignorenulls=True).over(w),
        combine=lambda c, l: F.coalesce(l, c),
    )


def fold_previous_row(name: str, value: Column, order_col: str) -> Fold:
    """``value`` (a struct, so it is non-null) of the key's row just before this one."""
    return Fold(
        name,
        local=lambda s: F.lag(value).over(s.ordered),
        block=None,
        prefix=lambda b, w: F.lag(b).over(w),
        combine=lambda c, l: F.coalesce(l, c),
        needs_lag=True,
        summary_local=lambda s: F.last(value).over(s.upto),
    )


# ---------------------------------------------------------------------------
# Operators over readings-shaped tables
#
# Each operator accepts a batch or a streaming DataFrame.  Analytic windows are
# not allowed on streams, so a stream is folded in keyed state instead; both
# forms return the same columns.


def _streamed(df, key, order, value, **wanted):
    from tidewater.streaming.running import running_values

    return running_values(df, key, order, value, **wanted)


def _streamed_holder(df, key, order, value, carried, which, name):
    found = _streamed(df, key, order, value, carried=carried)
    rest = [F.col(which)["r"][c].alias(c) for c in carried]
    return found.select(order, key, F.col(which)["o"].alias(f"{name}_{order}"), *rest, F.col(which)["v"].alias(value))


def running_sum(df, key="sensor_id", order="seq", value="vc", first="ts", rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Per key, after each row: the 64-bit sum of non-null ``value`` so far, with
    ``first`` kept at the key's first row's value."""
    if df.isStreaming:
        found = _streamed(df, key, order, value, first=first, summed=[value])
        return found.select(order, key, F.col("first").alias(first), F.col("sums")[value].alias(value))
    out = run_folds(
        df,
        [key],
        [order],
        [fold_sum("_sum", F.col(value).cast("long")), fold_first("_first", F.col(first), order)],
        rows_per_block,
    )
    return out.select(order, key, F.col("_first").alias(first), F.col("_sum").alias(value))


def _running_extreme(df, key, order, value, first, rows_per_block, fold):
    out = run_folds(df, [key], [order], [fold("_ext", F.col(value)), fold_first("_first", F.col(first), order)], rows_per_block)
    return out.select(order, key, F.col("_first").alias(first), F.col("_ext").alias(value))


def running_min(df, key="sensor_id", order="seq", value="vc", first="ts", rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Per key, after each row: the smallest non-null ``value`` so far; ``first`` keeps the first row's value."""
    if df.isStreaming:
        found = _streamed(df, key, order, value, first=first)
        return found.select(order, key, F.col("first").alias(first), F.col("low.v").alias(value))
    return _running_extreme(df, key, order, value, first, rows_per_block, fold_min)


def running_max(df, key="sensor_id", order="seq", value="vc", first="ts", rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Per key, after each row: the largest non-null ``value`` so far; ``first`` keeps the first row's value."""
    if df.isStreaming:
        found = _streamed(df, key, order, value, first=first)
        return found.select(order, key, F.col("first").alias(first), F.col("high.v").alias(value))
    return _running_extreme(df, key, order, value, first, rows_per_block, fold_max)


def running_min_by(df, key="sensor_id", order="seq", value="vc", carried=("ts",), rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Per key, after each row: the earlier-or-current row with the smallest
    non-null ``value``, the earliest winning ties.  Returns its order value as
    ``min_<order>`` and its ``carried`` columns and ``value``."""
    if df.isStreaming:
        return _streamed_holder(df, key, order, value, carried, "low", "min")
    pick = F.when(
        F.col(value).isNotNull(),
        F.struct(F.col(value).alias("v"), F.col(order).alias("o"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carried)]),
    )
    out = run_folds(df, [key], [order], [fold_min("_pick", pick)], rows_per_block)
    return out.select(
        order,
        key,
        F.col("_pick.o").alias(f"min_{order}"),
        *[F.col(f"_pick.c{i}").alias(c) for i, c in enumerate(carried)],
        F.col("_pick.v").alias(value),
    )


def running_max_by(df, key="sensor_id", order="seq", value="vc", carried=("ts",), rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Per key, after each row: the earlier-or-current row with the largest
    non-null ``value``, the earliest winning ties (the order is negated inside
    the comparison).  Returns ``max_<order>``, the ``carried`` columns and ``value``."""
    if df.isStreaming:
        return _streamed_holder(df, key, order, value, carried, "high", "max")
    pick = F.when(
        F.col(value).isNotNull(),
        F.struct(F.col(value).alias("v"), (-F.col(order)).alias("o"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carried)]),
    )
    out = run_folds(df, [key], [order], [fold_max("_pick", pick)], rows_per_block)
    return out.select(
        order,
        key,
        (-F.col("_pick.o")).alias(f"max_{order}"),
        *[F.col(f"_pick.c{i}").alias(c) for i, c in enumerate(carried)],
        F.col("_pick.v").alias(value),
    )


def running_reduce(df, key="sensor_id", order="seq", summed=("ts", "vc"), rows_per_block=DEFAULT_ROWS_PER_BLOCK, total="bigint"):
    """Per key, a running left fold that keeps the key and adds up ``summed``
    columns; the first row passes through.  Nulls are skipped, so a column is null
    while all its values so far are null.

    Sums are exact and never wrap.  Where one is outside the range of ``total`` it is
    null, and later sums that fit again are returned; a batch table's sums of any size
    come whole with ``total="decimal(38,0)"``."""
    if df.isStreaming:
        found = _streamed(df, key, order, summed[0], summed=summed)
        return found.select(order, key, *[F.col("sums")[c].alias(f"{c}_sum") for c in summed])
    folds = [fold_exact_sum(f"{c}_sum", F.col(c), total) for c in summed]
    out = run_folds(df, [key], [order], folds, rows_per_block)
    return out.select(order, key, *[f"{c}_sum" for c in summed])


def running_total(df, key="sensor_id", order="seq", value="vc", rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Per key, after each row: the key and the 64-bit total of non-null ``value`` so far."""
    if df.isStreaming:
        return _streamed(df, key, order, value, summed=[value]).select(order, key, F.col("sums")[value].alias("total"))
    out = run_folds(df, [key], [order], [fold_sum("total", F.col(value).cast("long"))], rows_per_block)
    return out.select(order, key, "total")


def running_average(df, key="sensor_id", order="seq", value="vc", rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Per key, after each row: exact 64-bit sum over count of non-null ``value``
    so far, as a double; null while the count is zero."""
    if df.isStreaming:
        found = _streamed(df, key, order, value, summed=[value])
        return found.select(order, key, (F.col("sums")[value].cast("double") / F.nullif("n", F.lit(0))).alias("avg"))
    out = run_folds(
        df,
        [key],
        [order],
        [fold_sum("_s", F.col(value).cast("long")), fold_count("_n", F.col(value))],
        rows_per_block,
    )
    avg = F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n"))
    return out.select(order, key, avg.alias("avg"))


def running_count(df, keys: Sequence[str], order: Sequence[str], out: str = "count", rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Per key, the number of rows up to and including each row, in ``order``."""
    res = run_folds(df, keys, order, [fold_count(out)], rows_per_block)
    return res


def jump_alerts(df, key="sensor_id", order="seq", value="vc", threshold=10, initial=0, rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Per key, alert rows where ``value`` differs from the key's previous
    non-null value by more than ``threshold``.  Rows with a null value are
    skipped entirely; the previous value starts at ``initial``.  The difference
    is taken in 64 bits."""
    if df.isStreaming:
        from tidewater.streaming.jobs import jump_alerts_query

        renamed = df.select(F.col(order).alias("seq"), F.col(key).alias("sensor_id"), F.col(value).alias("vc"))
        alerts = jump_alerts_query(renamed, threshold, initial)
        return alerts.select(F.col("seq").alias(order), F.col("sensor_id").alias(key), F.col("vc").alias(value), "previous")
    out = run_folds(df, [key], [order], [fold_last_non_null_before("_prev", F.col(value), order)], rows_per_block)
    previous = F.coalesce(F.col("_prev"), F.lit(initial).cast("int"))
    alerts = out.where(F.col(value).isNotNull()).select(order, key, value, previous.alias("previous"))
    return alerts.where(F.abs(F.col(value).cast("long") - F.col("previous").cast("long")) > threshold)


def previous_with_ttl(df, key="sensor_id", order="seq", value="vc", time="pt", ttl_seconds=5, rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Per key, each row with the previous row's ``value``; the previous is
    forgotten (null) when ``time`` has advanced by ``ttl_seconds`` or more since
    it was written.  Every row writes, including rows with a null value."""
    if df.isStreaming:
        from tidewater.streaming.running import previous_with_ttl_query

        return previous_with_ttl_query(df, key, order, value, time, ttl_seconds)
    prev = F.struct(F.col(value).alias("v"), F.col(time).alias("t"))
    out = run_folds(df, [key], [order], [fold_previous_row("_prev", prev, order)], rows_per_block)
    alive = (F.unix_micros(F.col(time)) - F.unix_micros(F.col("_prev.t"))) < F.lit(ttl_seconds * 1_000_000)
    return out.select(order, key, value, F.when(alive, F.col("_prev.v")).alias("previous"))


# ---------------------------------------------------------------------------
# Running top k


def _chained_top_k(df: DataFrame, value: str, before: WindowSpec, upto: WindowSpec, k: int, out: str) -> DataFrame:
    """Add ``out``: the k largest values so far, descending, duplicates kept.

    The i-th largest value of a prefix is the running maximum of
    ``c_i = min(value, (i-1)-th largest among strictly earlier rows)``, because
    the i-th largest of a set is the largest minimum over its i-element subsets.
    So k chained running maxima give the answer in linear time, with no list
    collected per row.  All windows share one partitioning and order.
    """
    cur = df.withColumn("_c1", F.col(value))
    tops = [F.max("_c1").over(upto)]
    for i in range(2, k + 1):
        prev = F.max(f"_c{i - 1}").over(before)
        cur = cur.withColumn(
            f"_c{i}", F.when(F.col(value).isNotNull() & prev.isNotNull(), F.least(F.col(value), prev))
        )
        tops.append(F.max(f"_c{i}").over(upto))
    cur = cur.withColumn(out, F.filter(F.array(*tops), lambda x: x.isNotNull()))
    return cur.drop(*[f"_c{i}" for i in range(1, k + 1)])


def running_top_k(df, key="sensor_id", order="seq", value="vc", k=3, rows_per_block=DEFAULT_ROWS_PER_BLOCK, bounds=None):
    """Per key, after each row: the k largest non-null ``value`` so far,
    descending, equal values kept separately; shorter while fewer exist.
    ``bounds`` (min, max, count of ``order``), when known, saves the sizing job."""
    if df.isStreaming:
        return _streamed(df, key, order, value, k=k).select(order, key, "top")
    scan = BlockedScan(df, [key], [order], rows_per_block, bounds)
    local = _chained_top_k(scan.df, value, scan.before, scan.upto, k, "_local_top")
    if scan.single:
        return scan.finish(local.select(order, key, F.col("_local_top").alias("top"), KEY, BLOCK))
    # A block's own top k is the running top k at its last row.
    block_top = local.groupBy(KEY, BLOCK).agg(F.max_by("_local_top", F.col(order)).alias("_bt"))
    # Top k of all blocks up to each block: the chained maxima again, over the
    # (at most k) values each block contributes, in block order.
    # Blocks whose values are all null keep one row, so they still receive a carry.
    parts = block_top.select(KEY, BLOCK, F.posexplode_outer("_bt").alias("_pos", "_v")).withColumn(
        "_pos", F.coalesce("_pos", F.lit(-1))
    )
    part_w = Window.partitionBy(KEY).orderBy(BLOCK, "_pos")
    upto_blocks = _chained_top_k(
        parts,
        "_v",
        part_w.rowsBetween(Window.unboundedPreceding, -1),
        part_w.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        k,
        "_p",
    )
    through = upto_blocks.groupBy(KEY, BLOCK).agg(F.max_by("_p", "_pos").alias("_through"))
    carry = through.select(KEY, BLOCK, F.lag("_through").over(Window.partitionBy(KEY).orderBy(BLOCK)).alias("_carry"))
    joined = scan.attach(local, carry)
    merged = F.slice(
        F.sort_array(F.concat(F.coalesce("_carry", F.array().cast(T.ArrayType(df.schema[value].dataType))), "_local_top"), asc=False),
        1,
        k,
    )
    return scan.finish(joined.select(order, key, merged.alias("top"), KEY, BLOCK))


# ---------------------------------------------------------------------------
# Running histogram

# Each row's map holds a key's whole histogram, so keys are cut into shorter blocks
# than for running numbers; each block starts from a copy of the counts before it.
HISTOGRAM_ROWS_PER_BLOCK = 1 << 18

# Map entries that a task holds at once.
_HISTOGRAM_ENTRIES = 1 << 20


def _counts_before_blocks(values: DataFrame) -> DataFrame:
    """For each block of a key, how often each value (``_v``) occurs in the key's earlier blocks."""
    counts = values.groupBy("_k", BLOCK, "_v").agg(F.count(F.lit(1)).alias("_n"))
    same = Window.partitionBy("_k", "_v").orderBy(BLOCK)
    # A count holds until the value's next block, or until the key's last one.
    last = F.max(BLOCK).over(Window.partitionBy("_k"))
    through = counts.select("_k", BLOCK, "_v", F.sum("_n").over(same).alias("_n"), F.coalesce(F.lead(BLOCK).over(same), last).alias("_until"))
    through = through.where(F.col("_v").isNotNull() & (F.col("_until") > F.col(BLOCK)))
    return through.select("_k", F.explode(F.sequence(F.col(BLOCK) + 1, F.col("_until"))).alias(BLOCK), "_v", "_n")


def running_histogram(df, key="sensor_id", order="seq", value="vc", rows_per_block=HISTOGRAM_ROWS_PER_BLOCK):
    """Per key, after each row: the whole map from each non-null ``value`` so far
    to its count.  A row with a null value repeats the previous map.

    The output is inherently rows times distinct values.  Tasks read the rows of each
    ``(key, block)`` in order, after the counts of the key's earlier blocks, and hand
    on the maps of a few rows at a time, so memory grows only with the distinct values.
    """
    if df.isStreaming:
        from tidewater.streaming.running import running_histogram_query

        return running_histogram_query(df, key, order, value)
    most = _HISTOGRAM_ENTRIES

    # Nested, so that Spark ships it with the job rather than importing this module on the workers.
    def fold(batches):
        import numpy as np
        import pyarrow as pa

        codes, counts, last = {}, np.zeros(0, dtype="int64"), None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, block, level = batch.column("_k"), batch.column("_b").to_numpy(), batch.column("_v")
            there, levels = level.is_valid().to_numpy(zero_copy_only=False), level.fill_null(0).to_numpy()
            carried = batch.column("_n").fill_null(0).to_numpy()
            # Groups are told apart from the last row of the batch before.
            named = pa.concat_arrays([keys[:1] if last is None else last[0], keys]).dictionary_encode(null_encoding="encode").indices.to_numpy()
            blocks = np.concatenate([block[:1] if last is None else last[1], block])
            last = keys[-1:], block[-1:]
            fresh = (np.diff(named) != 0) | (np.diff(blocks) != 0)
            edges = np.unique(np.concatenate([[0], np.nonzero(fresh)[0], [len(block)]]))
            before = batch.column("_before").to_numpy(zero_copy_only=False)
            ready, sizes, entries = [], [], 0
            for a, b in zip(edges[:-1], edges[1:]):
                if fresh[a]:
                    codes, counts = {}, np.zeros(0, dtype="int64")
                start = a + int(before[a:b].sum())
                if start > a:
                    codes |= {v: len(codes) + i for i, v in enumerate(levels[a:start].tolist())}
                    counts = np.concatenate([counts, carried[a:start]])
                while start < b:
                    width = len(codes)
                    stop = min(b, start + max(1, int((np.sqrt(width * width + 4 * most) - width) / 2)))
                    active = np.empty(stop - start, dtype="int64")
                    code = np.full(stop - start, -1)
                    for i, (known, v) in enumerate(zip(there[start:stop].tolist(), levels[start:stop].tolist())):
                        if known:
                            code[i] = codes.setdefault(v, len(codes))
                        active[i] = len(codes)
                    so_far = np.zeros((stop - start, len(codes)), dtype="int64")
                    so_far[0, : len(counts)] = counts
                    so_far[np.nonzero(code >= 0)[0], code[code >= 0]] += 1
                    np.cumsum(so_far, axis=0, out=so_far)
                    counts = so_far[-1].copy()
                    shown = np.arange(len(codes)) < active[:, None]
                    names = np.fromiter(codes, dtype="int32", count=len(codes))
                    ready.append((np.arange(start, stop), np.broadcast_to(names, so_far.shape)[shown], so_far[shown]))
                    sizes.append(active)
                    entries += int(active.sum())
                    start = stop
                    if entries >= most // 2:
                        yield maps(batch, ready, sizes)
                        ready, sizes, entries = [], [], 0
            if ready:
                yield maps(batch, ready, sizes)

    def maps(batch, ready, sizes):
        import numpy as np
        import pyarrow as pa

        rows, names, counts = (np.concatenate(part) for part in zip(*ready))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype("int32")
        found = pa.MapArray.from_arrays(pa.array(ends), pa.array(names), pa.array(counts))
        picked = pa.array(rows)
        return pa.RecordBatch.from_arrays([batch.column("_o").take(picked), batch.column("_k").take(picked), found], names=["_o", "_k", "counts"])

    scan = BlockedScan(df, [key], [order], rows_per_block)
    rows = scan.df.select(BLOCK, F.col(order).alias("_o"), F.col(key).alias("_k"), F.col(value).cast("int").alias("_v"))
    feed = rows.select("*", F.lit(None).cast("long").alias("_n"), F.lit(False).alias("_before"))
    if not scan.single:
        earlier = _counts_before_blocks(rows).withColumn("_before", F.lit(True))
        feed = feed.unionByName(earlier, allowMissingColumns=True)
    feed = feed.withColumnRenamed(BLOCK, "_b").repartition("_k", "_b").sortWithinPartitions("_k", "_b", F.desc("_before"), "_o")
    schema = T.StructType(
        [
            T.StructField("_o", df.schema[order].dataType),
            T.StructField("_k", df.schema[key].dataType),
            T.StructField("counts", T.MapType(T.IntegerType(), T.LongType())),
        ]
    )
    return feed.mapInArrow(fold, schema).select(F.col("_o").alias(order), F.col("_k").alias(key), "counts")


def running_histogram_changes(df, key="sensor_id", order="seq", value="vc", rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Per key, after each row with a non-null ``value``: only the map entry
    that changed, the count of that value so far.  Linear in the rows, where
    ``running_histogram`` emits rows times distinct values; applying the
    changes in order rebuilds every full map."""
    kept = df.where(F.col(value).isNotNull())
    counted = running_count(kept, [key, value], [order], "count", rows_per_block)
    return counted.select(order, key, value, F.col("count").cast("long").alias("count"))
