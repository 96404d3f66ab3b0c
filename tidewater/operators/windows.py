"""Keyed and unkeyed time windows on batch tables.

Windows are half-open ``[start, end)``, aligned to the epoch, and emit nothing
when empty.  Aggregations are plain ``groupBy`` over the window start, so Spark
aggregates partially before the shuffle; a hot key is split across its many
windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.eventtime import flag_late, sliding_windows_not_late, tumbling_start_ms
from tidewater.operators.scan import GLOBAL_ROWS_PER_BLOCK


def _bounds(start_ms: Column, size_ms: int) -> list[Column]:
    return [
        F.timestamp_millis(start_ms).alias("window_start"),
        F.timestamp_millis(start_ms + F.lit(size_ms)).alias("window_end"),
    ]


def _row_struct(order: str, time: str, value: str) -> Column:
    return F.struct(F.col(order).alias(order), F.col(time).alias(time), F.col(value).alias(value))


def window_contents_event(
    df: DataFrame,
    key: str = "sensor_id",
    time: str = "ts",
    order: str = "seq",
    value: str = "vc",
    size_ms: int = 10_000,
    delay_ms: int = 0,
    rows_per_block: int = GLOBAL_ROWS_PER_BLOCK,
) -> DataFrame:
    """Per key and tumbling event-time window: the count and all kept rows as
    ``(order, time, value)`` structs sorted by ``order``.  Rows late under one
    global watermark ``delay_ms`` behind are left out.  On a stream the
    watermark moves between micro-batches and windows are emitted once closed."""
    if df.isStreaming:
        grouped = _watermarked(df, time, delay_ms).groupBy(key, F.window("_et", f"{size_ms} milliseconds")).agg(
            F.count(F.lit(1)).alias("count"),
            F.array_sort(F.collect_list(_row_struct(order, time, value))).alias("rows"),
        )
        return grouped.select(key, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "count", "rows")
    flagged = flag_late(df, time, order, size_ms, delay_ms, rows_per_block).where(~F.col("_late"))
    grouped = flagged.groupBy(key, "_wstart").agg(
        F.count(F.lit(1)).alias("count"),
        F.array_sort(F.collect_list(_row_struct(order, time, value))).alias("rows"),
    )
    return grouped.select(key, *_bounds(F.col("_wstart"), size_ms), "count", "rows")


def window_counts_event(
    df: DataFrame,
    key: str = "sensor_id",
    time: str = "ts",
    order: str = "seq",
    size_ms: int = 10_000,
    delay_ms: int = 3000,
    rows_per_block: int = GLOBAL_ROWS_PER_BLOCK,
) -> DataFrame:
    """Per key, row counts in tumbling event-time windows, leaving out rows that
    are late under one global watermark ``delay_ms`` behind.  On a stream the
    watermark moves between micro-batches and windows are emitted once closed."""
    if df.isStreaming:
        grouped = _watermarked(df, time, delay_ms).groupBy(key, F.window("_et", f"{size_ms} milliseconds")).agg(
            F.count(F.lit(1)).alias("count")
        )
        return grouped.select(key, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "count")
    flagged = flag_late(df, time, order, size_ms, delay_ms, rows_per_block).where(~F.col("_late"))
    grouped = flagged.groupBy(key, "_wstart").agg(F.count(F.lit(1)).alias("count"))
    return grouped.select(key, *_bounds(F.col("_wstart"), size_ms), "count")


def _watermarked(df: DataFrame, time: str, delay_ms: int) -> DataFrame:
    """Event time from epoch milliseconds, with a watermark ``delay_ms`` behind."""
    return df.withColumn("_et", F.timestamp_millis(F.col(time).cast("long"))).withWatermark("_et", f"{delay_ms} milliseconds")


def _processing_window(df: DataFrame, arrival: str, size: str) -> DataFrame:
    return df.withColumn("_w", F.window(F.col(arrival), size))


def window_contents_processing(
    df: DataFrame, key: str = "sensor_id", arrival: str = "pt", order: str = "seq", time: str = "ts", value: str = "vc", size: str = "10 seconds"
) -> DataFrame:
    """Per key and tumbling processing-time window of ``arrival``: the count and
    all rows that arrived in it, sorted by ``order``."""
    grouped = _processing_window(df, arrival, size).groupBy(key, "_w").agg(
        F.count(F.lit(1)).alias("count"),
        F.array_sort(F.collect_list(_row_struct(order, time, value))).alias("rows"),
    )
    return grouped.select(key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "count", "rows")


def window_reduce(df: DataFrame, key: str = "sensor_id", arrival: str = "pt", size: str = "10 seconds", summed=("ts", "vc")) -> DataFrame:
    """Per key and processing-time window: 64-bit sums of the ``summed``
    columns (null when all values are null)."""
    grouped = _processing_window(df, arrival, size).groupBy(key, "_w").agg(
        *[F.sum(F.col(c).cast("long")).alias(f"{c}_sum") for c in summed]
    )
    return grouped.select(key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *[f"{c}_sum" for c in summed])


def window_aggregate(df: DataFrame, key: str = "sensor_id", arrival: str = "pt", size: str = "10 seconds") -> DataFrame:
    """Per key and processing-time window, a fold with an initial accumulator
    (zero sums) and a final step: the row count and the sums of ``ts`` and of
    non-null ``vc`` (0 when all are null).  The accumulator is a set of sums, so
    partial results merge in any order."""
    grouped = _processing_window(df, arrival, size).groupBy(key, "_w").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("ts").cast("long")).alias("ts_sum"),
        F.sum(F.col("vc").cast("long")).alias("_vc"),
    )
    return grouped.select(
        key,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "n",
        F.coalesce("ts_sum", F.lit(0)).cast("long").alias("ts_sum"),
        F.coalesce("_vc", F.lit(0)).cast("long").alias("vc_sum"),
    )


def window_sliding_counts(df: DataFrame, time: str = "ts", size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    """Row counts in unkeyed sliding event-time windows (no lateness)."""
    exploded = sliding_windows_not_late(df, time=time, size_ms=size_ms, slide_ms=slide_ms, delay_ms=None)
    grouped = exploded.groupBy("_wstart").agg(F.count(F.lit(1)).alias("count"))
    return grouped.select(*_bounds(F.col("_wstart"), size_ms), "count")


def window_top_n(
    df: DataFrame,
    value: str = "vc",
    time: str = "ts",
    order: str = "seq",
    size_ms: int = 10_000,
    slide_ms: int = 5_000,
    delay_ms: int = 3000,
    n: int = 2,
    rows_per_block: int = GLOBAL_ROWS_PER_BLOCK,
) -> DataFrame:
    """The ``n`` most frequent values in each sliding event-time window, ties to
    the smaller value, with rank and count.  Rows late for a window under one
    global watermark are not counted there; null values are ignored.

    Counting is a partial aggregation on ``(window, value)``; the ranking runs
    per window on those counts and Spark limits each window group to ``n`` rows
    before the final sort.

    On a stream the watermark moves between micro-batches; a second stateful
    aggregation keeps the ``n`` best of each window and emits them once the
    window closes.
    """
    if df.isStreaming:
        kept = _watermarked(df, time, delay_ms).where(F.col(value).isNotNull())
        counts = kept.groupBy(F.window("_et", f"{size_ms} milliseconds", f"{slide_ms} milliseconds").alias("_w"), value).agg(
            F.count(F.lit(1)).alias("count")
        )
        best = counts.groupBy("_w").agg(
            F.slice(F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("nc"), F.col(value).alias("v")))), 1, n).alias("_top")
        )
        return best.select(
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            F.posexplode("_top").alias("_p", "_t"),
        ).select(
            "window_start",
            "window_end",
            (F.col("_p") + 1).cast("int").alias("rank"),
            F.col("_t.v").alias(value),
            (-F.col("_t.nc")).alias("count"),
        )
    # Rows with a null value still advance the watermark, so they are dropped
    # only after lateness has been decided.
    exploded = sliding_windows_not_late(df, time, order, size_ms, slide_ms, delay_ms, rows_per_block).where(
        F.col(value).isNotNull()
    )
    counts = exploded.groupBy("_wstart", value).agg(F.count(F.lit(1)).alias("count"))
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("_wstart").orderBy(F.desc("count"), F.asc(value)))
    ).where(F.col("rank") <= n)
    return ranked.select(*_bounds(F.col("_wstart"), size_ms), F.col("rank").cast("int").alias("rank"), value, "count")
