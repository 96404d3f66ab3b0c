"""Removing re-sent copies of readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first_arrival(
    df: DataFrame,
    identity: Sequence[str] = ("sensor_id", "ts", "vc"),
    order: str = "seq",
    arrival: str = "pt",
    delay: str = "10 minutes",
) -> DataFrame:
    """One row per distinct ``identity`` (nulls equal to nulls): the copy with
    the smallest ``order``, all columns unchanged.

    ``min(order)`` and ``min_by(column, order)`` are mergeable aggregates
    with fixed-width buffers, so Spark hash-aggregates each task's rows down to
    one per identity before the shuffle and a heavily repeated reading never
    piles up in one task.  ``order`` must be unique, so the picked copy is exact.

    On a stream, each reading is kept the first time it arrives, however old its
    event time is, and copies that arrive within ``delay`` of it are dropped.
    The watermark follows the ``arrival`` time, which bounds the state.
    """
    if df.isStreaming:
        return df.withWatermark(arrival, delay).dropDuplicatesWithinWatermark(list(identity))
    rest = [c for c in df.columns if c not in identity and c != order]
    picked = df.groupBy(*identity).agg(
        F.min(order).alias(order), *[F.min_by(F.col(c), F.col(order)).alias(c) for c in rest]
    )
    return picked.select(*df.columns)
