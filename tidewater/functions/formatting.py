"""Rendering readings and times as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_null(value: Column) -> Column:
    """Decimal text of ``value``, or the word ``null`` for a null, as string concatenation in Java shows it."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def reading_record(sensor_id: Column, ts: Column, vc: Column) -> Column:
    """``WaterSensor(id=<id>, ts=<ts>, vc=<vc>)`` with nulls written as ``null``."""
    return F.concat(
        F.lit("WaterSensor(id="),
        text_or_null(sensor_id),
        F.lit(", ts="),
        text_or_null(ts),
        F.lit(", vc="),
        text_or_null(vc),
        F.lit(")"),
    )


def above_threshold_warning(record: Column, vc: Column, limit: int = 10) -> Column:
    """``<record> level <vc> above <limit>`` when ``vc > limit``, else null."""
    return F.when(vc > limit, F.concat(record, F.lit(" level "), vc.cast("string"), F.lit(f" above {limit}")))


def format_seconds(millis: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in the session time zone (UTC)."""
    return F.date_format(F.timestamp_millis(millis.cast("long")), "yyyy-MM-dd HH:mm:ss")


def format_millis(millis: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.SSS`` in the session time zone (UTC)."""
    return F.date_format(F.timestamp_millis(millis.cast("long")), "yyyy-MM-dd HH:mm:ss.SSS")
