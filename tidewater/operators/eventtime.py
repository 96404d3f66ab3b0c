"""Event time, watermarks and late-row audits on batch tables.

A stream's watermark trails the largest event time seen so far.  On a table
with an arrival-order column the same quantity is a running maximum over
arrival order, so each audit here is exact per row (a stream only updates its
watermark between micro-batches).  The running maximum runs on the blocked
scan, so it is computed in parallel although it has no key.

Times are epoch milliseconds in a bigint column unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import GLOBAL_ROWS_PER_BLOCK, global_max_before


def assign_event_time(df: DataFrame, field: str = "ts", unit: str = "ms", out: str = "et") -> DataFrame:
    """Add an event-time timestamp from an epoch field in ``ms`` or ``s``,
    computed in 64 bits so large values do not wrap."""
    value = F.col(field).cast("long")
    et = F.timestamp_millis(value) if unit == "ms" else F.timestamp_seconds(value)
    return df.withColumn(out, et)


def with_watermark_before(
    df: DataFrame,
    time: str = "ts",
    order: str = "seq",
    delay_ms: int = 0,
    out: str = "watermark",
    rows_per_block: int = GLOBAL_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the watermark in force when each row arrives: the largest ``time``
    among rows earlier in ``order``, minus ``delay_ms``, minus 1 ms; null before
    the first row.  One watermark covers all keys."""
    high = global_max_before(df, time, order, "_high", inclusive=False, rows_per_block=rows_per_block)
    return high.withColumn(out, F.col("_high") - F.lit(delay_ms + 1)).drop("_high")


def watermark_trace_per_event(
    df: DataFrame, time: str = "ts", order: str = "seq", delay_ms: int = 3000, rows_per_block: int = GLOBAL_ROWS_PER_BLOCK
) -> DataFrame:
    """The watermark emitted after each row when it advances on every event:
    largest ``time`` up to and including the row, minus ``delay_ms`` and 1 ms."""
    high = global_max_before(df, time, order, "_high", inclusive=True, rows_per_block=rows_per_block)
    return high.select(order, time, (F.col("_high") - F.lit(delay_ms + 1)).alias("watermark"))


def behind_watermark(
    df: DataFrame, time: str = "ts", order: str = "seq", delay_ms: int = 0, rows_per_block: int = GLOBAL_ROWS_PER_BLOCK
) -> DataFrame:
    """Each row with the watermark before it and ``behind``: true when
    ``time <= watermark``, false when there is no watermark yet."""
    wm = with_watermark_before(df, time, order, delay_ms, rows_per_block=rows_per_block)
    behind = F.coalesce(F.col(time) <= F.col("watermark"), F.lit(False))
    return wm.select(order, time, "watermark", behind.alias("behind"))


def watermark_trace_periodic(
    df: DataFrame,
    time: str = "ts",
    arrival: str = "pt",
    order: str = "seq",
    period_ms: int = 2000,
    delay_ms: int = 3000,
) -> DataFrame:
    """The watermark in force at each row's arrival when it is published every
    ``period_ms`` of processing time.  Ticks fall on epoch-aligned multiples of
    the period; at tick ``t`` the watermark is the largest ``time`` among rows
    that arrived before ``t``, minus ``delay_ms`` and 1 ms.  A row sees the
    value published at the latest tick at or before its arrival.

    Rows arriving before tick ``t`` are exactly the rows of earlier periods, so
    the value per period is a running maximum over the (much smaller) table of
    per-period maxima, joined back to the rows by period.
    """
    tick = F.floor(F.unix_millis(F.col(arrival)) / F.lit(period_ms)).cast("long")
    tagged = df.withColumn("_tick", tick)
    per_tick = tagged.groupBy("_tick").agg(F.max(time).alias("_tick_max"))
    published = global_max_before(per_tick, "_tick_max", "_tick", "_high", inclusive=False)
    joined = tagged.join(published.select("_tick", "_high"), "_tick", "left")
    return joined.select(order, arrival, time, (F.col("_high") - F.lit(delay_ms + 1)).alias("watermark"))


def tumbling_start_ms(time: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned ``[start, start + size)`` window holding ``time`` (ms)."""
    return time - F.pmod(time, F.lit(size_ms))


def late_rows(
    df: DataFrame,
    time: str = "ts",
    order: str = "seq",
    window_ms: int = 10_000,
    delay_ms: int = 3000,
    rows_per_block: int = GLOBAL_ROWS_PER_BLOCK,
) -> DataFrame:
    """Rows that arrive after their tumbling window has closed.

    Before each row, the high-water mark is the largest ``time`` among rows
    earlier in ``order``; the row is late when its window end is at or below
    that mark minus ``delay_ms``.  Returns the late rows with their window
    bounds and the watermark (mark minus delay minus 1 ms).
    """
    flagged = flag_late(df, time, order, window_ms, delay_ms, rows_per_block)
    return flagged.where("_late").select(
        order,
        "sensor_id",
        time,
        F.timestamp_millis("_wstart").alias("window_start"),
        F.timestamp_millis(F.col("_wstart") + window_ms).alias("window_end"),
        (F.col("_high") - F.lit(delay_ms + 1)).alias("watermark"),
    )


def flag_late(
    df: DataFrame,
    time: str = "ts",
    order: str = "seq",
    window_ms: int = 10_000,
    delay_ms: int = 3000,
    rows_per_block: int = GLOBAL_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``_wstart`` (ms), ``_high`` (largest earlier time) and ``_late`` for
    one tumbling window per row."""
    high = global_max_before(df, time, order, "_high", rows_per_block=rows_per_block)
    start = tumbling_start_ms(F.col(time), window_ms)
    late = F.coalesce((start + window_ms) <= (F.col("_high") - delay_ms), F.lit(False))
    return high.withColumn("_wstart", start).withColumn("_late", late)


def sliding_windows_not_late(
    df: DataFrame,
    time: str = "ts",
    order: str = "seq",
    size_ms: int = 10_000,
    slide_ms: int = 5_000,
    delay_ms: int | None = 3000,
    rows_per_block: int = GLOBAL_ROWS_PER_BLOCK,
) -> DataFrame:
    """One row per (row, sliding window it belongs to and is not late for).

    Windows are ``[start, start + size)`` starting on epoch-aligned multiples of
    the slide; ``size`` must be a multiple of ``slide``.  With ``delay_ms``
    set, a row is dropped from a window whose end is at or below the largest
    earlier ``time`` minus the delay.  Adds ``_wstart`` in ms.
    """
    per_row = size_ms // slide_ms
    base = df
    if delay_ms is not None:
        base = global_max_before(df, time, order, "_high", rows_per_block=rows_per_block)
    last_start = tumbling_start_ms(F.col(time), slide_ms)
    starts = F.sequence(last_start - F.lit((per_row - 1) * slide_ms), last_start, F.lit(slide_ms))
    exploded = base.withColumn("_wstart", F.explode(starts))
    if delay_ms is not None:
        late = F.coalesce((F.col("_wstart") + size_ms) <= (F.col("_high") - delay_ms), F.lit(False))
        exploded = exploded.where(~late).drop("_high")
    return exploded
