"""Timer firings on batch tables.

Each row registers a timer for its key at its time plus a delay; equal key and
time fire once.  In batch form this is a distinct set of ``(key, fire time)``
pairs, computed with a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def processing_time_timers(df: DataFrame, key: str = "sensor_id", arrival: str = "pt", delay_ms: int = 5000) -> DataFrame:
    """Every timer fires: one row per distinct key and ``arrival`` (truncated to
    the millisecond) plus ``delay_ms``."""
    fire = F.timestamp_millis(F.unix_millis(F.col(arrival)) + F.lit(delay_ms))
    return df.select(key, fire.alias("fire_time")).distinct()


def event_time_timers(df: DataFrame, key: str = "sensor_id", time: str = "ts", delay_ms: int = 5000, watermark_delay_ms: int = 3000) -> DataFrame:
    """Timers at ``time + delay_ms`` that the final watermark has reached.

    The final watermark is the largest ``time`` minus ``watermark_delay_ms``
    minus 1 ms, a scalar subquery that Spark evaluates once before filtering.
    """
    final = df.agg((F.max(time) - F.lit(watermark_delay_ms + 1)).alias("_wm"))
    fires = df.select(key, (F.col(time).cast("long") + F.lit(delay_ms)).alias("fire_ts")).distinct()
    return fires.where(F.col("fire_ts") <= final.scalar())
