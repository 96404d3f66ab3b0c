"""Arbitrary keyed logic on streams: per-key state and event-time timers.

``keyed_process`` runs a user ``StatefulProcessor`` per key with
``transformWithStateInPandas``: the processor sees the key, each micro-batch of
the key's rows, its own state variables and timers, and the watermark.  State
lives in the RocksDB state store and is restored from the checkpoint after a
restart.  Each key's rows are handed over in ``seq`` order within a batch.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.session import ROCKSDB_PROVIDER

STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark) -> None:
    """Select the state store that supports several state variables and timers
    per key.  It must be set before the query first starts."""
    if spark.conf.get(STATE_STORE_PROVIDER, None) != ROCKSDB_PROVIDER:
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def keyed_process(
    stream: DataFrame,
    key: str,
    processor: StatefulProcessor,
    output_schema: str,
    event_time: str | None = None,
    delay: str = "3 seconds",
) -> DataFrame:
    """Run ``processor`` per ``key``.  With ``event_time`` (a timestamp column)
    the input is watermarked ``delay`` behind and timers fire on event time;
    otherwise timers fire on processing time."""
    use_rocksdb_state(stream.sparkSession)
    if event_time:
        stream = stream.withWatermark(event_time, delay)
        mode = "EventTime"
    else:
        mode = "ProcessingTime"
    return stream.groupBy(key).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output_schema, outputMode="Append", timeMode=mode
    )


# Rows that ``SensorActivity`` returns at a time.
ROWS_AT_ONCE = 50_000

SENSOR_ACTIVITY_SCHEMA = "sensor_id string, kind string, seq long, event_ms long, count long, last_vc int"


class SensorActivity(StatefulProcessor):
    """Example keyed logic for readings: count each sensor's readings, remember
    its last level, and keep one silence timer per sensor, ``timer_ms`` after
    its latest reading's event time; a new reading moves the timer.  Emits one
    ``reading`` row per input row and one ``timer`` row when a sensor has been
    silent for ``timer_ms`` of event time, with the count and last level."""

    def __init__(self, timer_ms: int = 5000):
        self.timer_ms = timer_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", "count long")
        self.last = handle.getValueState("last", "vc int")

    def handleInputRows(self, key, rows, timerValues):
        count = self.count.get()[0] if self.count.exists() else 0
        last = self.last.get()[0] if self.last.exists() else None
        # Only the numbers of a busy sensor are held until its rows are in order.
        batch = pd.concat([part[["seq", "ts", "vc"]] for part in rows], ignore_index=True).sort_values("seq", ignore_index=True)
        latest = int(batch["ts"].max()) + self.timer_ms
        current = list(self.handle.listTimers())
        if not current or latest > max(current):
            for t in current:
                self.handle.deleteTimer(t)
            self.handle.registerTimer(latest)
        for start in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.iloc[start : start + ROWS_AT_ONCE]
            levels = part["vc"].astype("Int32").ffill()
            if last is not None:
                levels = levels.fillna(last)
            if not pd.isna(levels.iloc[-1]):
                last = int(levels.iloc[-1])
            counts = range(count + 1, count + len(part) + 1)
            count += len(part)
            yield pd.DataFrame({"sensor_id": key[0], "kind": "reading", "seq": part["seq"], "event_ms": part["ts"], "count": counts, "last_vc": levels})
        self.count.update((count,))
        if last is not None:
            self.last.update((last,))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        count = self.count.get()[0] if self.count.exists() else 0
        last = self.last.get()[0] if self.last.exists() else None
        yield pd.DataFrame(
            {
                "sensor_id": [key[0]],
                "kind": ["timer"],
                "seq": [None],
                "event_ms": [expiredTimerInfo.getExpiryTimeInMs()],
                "count": [count],
                "last_vc": [last],
            }
        )

    def close(self) -> None:
        pass


def sensor_activity(readings_stream: DataFrame, timer_ms: int = 5000, delay: str = "3 seconds") -> DataFrame:
    """``SensorActivity`` over a readings stream, with event time from ``ts`` (ms)."""
    with_time = readings_stream.select("seq", "sensor_id", "ts", "vc", F.timestamp_millis("ts").alias("et"))
    return keyed_process(with_time, "sensor_id", SensorActivity(timer_ms), SENSOR_ACTIVITY_SCHEMA, "et", delay)


TIMER_FIRING_SCHEMA = "sensor_id string, fire_time timestamp"


class ProcessingTimers(StatefulProcessor):
    """Each row schedules a callback ``delay_ms`` of processing time after it is
    processed; rows of a key in one micro-batch share the batch's processing
    time, so equal key and time fire once.  Emits ``(key, fire_time)`` per firing."""

    def __init__(self, delay_ms: int = 5000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues):
        for _ in rows:
            pass
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.delay_ms)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        fire = pd.to_datetime(expiredTimerInfo.getExpiryTimeInMs(), unit="ms")
        yield pd.DataFrame({"sensor_id": [key[0]], "fire_time": [fire]})

    def close(self) -> None:
        pass


def processing_timers(readings_stream: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Processing-time timers per sensor on a live stream; run it with a
    processing-time trigger, since timers fire on the wall clock."""
    return keyed_process(readings_stream.select("sensor_id"), "sensor_id", ProcessingTimers(delay_ms), TIMER_FIRING_SCHEMA)
