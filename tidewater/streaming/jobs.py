"""Streaming forms of the sensor jobs.

Each ``*_query`` function builds the streaming DataFrame; each ``run_*``
function runs it to a sink with a checkpoint so that a stopped job resumes
where it left off; ``read_*`` functions give what a reader of the sink sees.
"""

from __future__ import annotations

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewater.functions.text import split_tokens
from tidewater.streaming.runner import run_batches, run_to_files, write_batch

# --- word count --------------------------------------------------------------------------


def word_count_query(lines: DataFrame, text: str = "value") -> DataFrame:
    """Running word counts over a stream of lines (update mode)."""
    return lines.select(F.explode(split_tokens(F.col(text))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def run_word_count(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Keep word counts across micro-batches; each batch writes the counts it
    changed.  Counts only grow, so the latest count of a word is its largest."""
    counts = word_count_query(lines)
    return run_batches(counts, lambda b, i: write_batch(b, i, out_path), checkpoint, "update", available_now)


def read_word_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).groupBy("word").agg(F.max("count").alias("count"))


RUNNING_WORD_SCHEMA = "line_id long, pos int, word string, count long"


def running_word_count_query(lines: DataFrame, text: str = "value", order: str = "line_id") -> DataFrame:
    """For each token occurrence of a stream of lines, the count of that word so
    far.  The count per word is keyed state; within a micro-batch a word's
    occurrences are counted in ``(order, pos)`` order, so the result equals the
    batch job when micro-batches arrive in line order."""

    def fold(key, frames, state):
        count = state.get[0] if state.exists else 0
        batch = pd.concat(list(frames), ignore_index=True).sort_values(["line_id", "pos"])
        n = len(batch)
        state.update((count + n,))
        yield pd.DataFrame(
            {
                "line_id": batch["line_id"].to_numpy(),
                "pos": batch["pos"].to_numpy(),
                "word": [key[0]] * n,
                "count": list(range(count + 1, count + n + 1)),
            }
        )

    occurrences = lines.select(
        F.col(order).cast("long").alias("line_id"), F.posexplode(split_tokens(F.col(text))).alias("pos", "word")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))
    return occurrences.groupBy("word").applyInPandasWithState(
        fold, RUNNING_WORD_SCHEMA, "count long", "append", GroupStateTimeout.NoTimeout
    )


# --- jump alerts with keyed state --------------------------------------------------------

JUMP_ALERT_SCHEMA = "seq long, sensor_id string, vc int, previous int"


def jump_alerts_query(readings: DataFrame, threshold: int = 10, initial: int = 0) -> DataFrame:
    """Per sensor, alert when a level differs from the previous non-null level
    by more than ``threshold``; the previous level is kept in keyed state
    across micro-batches.  Within a batch a sensor's rows are folded in ``seq``
    order, so the result equals the batch job when batches arrive in seq order."""

    def fold(key, frames, state):
        prev = state.get[0] if state.exists else None
        batch = pd.concat(list(frames), ignore_index=True).sort_values("seq")
        seqs, vcs, prevs = [], [], []
        for seq, vc in zip(batch["seq"].to_numpy(), batch["vc"].to_numpy()):
            if pd.isna(vc):
                continue
            vc = int(vc)
            base = initial if prev is None else prev
            if abs(vc - base) > threshold:
                seqs.append(int(seq))
                vcs.append(vc)
                prevs.append(base)
            prev = vc
        if prev is not None:
            state.update((prev,))
        if seqs:
            yield pd.DataFrame({"seq": seqs, "sensor_id": [key[0]] * len(seqs), "vc": vcs, "previous": prevs})

    return readings.select("seq", "sensor_id", "vc").groupBy("sensor_id").applyInPandasWithState(
        fold, JUMP_ALERT_SCHEMA, "prev int", "append", GroupStateTimeout.NoTimeout
    )


# --- interval join --------------------------------------------------------------------------


def interval_join_query(
    left: DataFrame, right: DataFrame, delay: str = "10 minutes", lower_s: int = -2, upper_s: int = 2, bucket_s: int = 60
) -> DataFrame:
    """Stream-stream join of equal keys with ``right.sec`` within
    ``[left.sec + lower, left.sec + upper]``; both inputs are watermarked
    ``delay`` behind so the join state stays bounded.

    Rows meet by key and time bucket, so the state of a hot key is spread over
    tasks.  A right row is in one bucket; a left row near an edge is in two.

    The state holds each row's time once, as the watermarked timestamp, and times
    are compared as whole seconds: adding an interval to a timestamp for each pair
    of a bucket goes through the calendar of the session's time zone.
    """
    def bucket(sec: Column) -> Column:
        return F.floor(sec / bucket_s)

    lhs = left.select(
        F.col("key").alias("key"), F.col("seq").alias("left_seq"), F.timestamp_seconds("sec").alias("l_et"),
        F.explode(F.sequence(bucket(F.col("sec") + lower_s), bucket(F.col("sec") + upper_s))).alias("bucket"),
    ).withWatermark("l_et", delay)
    rhs = right.select(
        F.col("key").alias("r_key"), F.col("seq").alias("right_seq"), F.timestamp_seconds("sec").alias("r_et"), "payload",
    ).withWatermark("r_et", delay)
    left_sec, right_sec = F.col("l_et").cast("long"), F.col("r_et").cast("long")
    cond = (
        (F.col("key") == F.col("r_key"))
        & (F.col("bucket") == bucket(right_sec))
        & (right_sec >= left_sec + lower_s)
        & (right_sec <= left_sec + upper_s)
    )
    return lhs.join(rhs, cond, "inner").select(
        "key", "left_seq", "right_seq", left_sec.cast("int").alias("left_sec"), right_sec.cast("int").alias("right_sec"), "payload"
    )


# --- event-time windows ----------------------------------------------------------------------


def with_event_time(readings: DataFrame, delay: str) -> DataFrame:
    return readings.withColumn("et", F.timestamp_millis("ts")).withWatermark("et", delay)


def window_counts_query(readings: DataFrame, size: str = "10 seconds", delay: str = "3 seconds") -> DataFrame:
    """Per sensor, counts in tumbling event-time windows, emitted once each
    window closes under the watermark (append mode)."""
    counts = with_event_time(readings, delay).groupBy("sensor_id", F.window("et", size)).agg(F.count(F.lit(1)).alias("count"))
    return counts.select("sensor_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "count")


def processing_window_counts_query(readings: DataFrame, size: str = "10 seconds", arrival: str | None = None) -> DataFrame:
    """Per sensor, counts in tumbling processing-time windows.  Without an
    ``arrival`` column the wall clock at processing is used.  Windows on the
    wall clock are revised as rows arrive, so run it in update mode."""
    at = F.col(arrival) if arrival else F.current_timestamp()
    counts = readings.withColumn("_pt", at).groupBy("sensor_id", F.window("_pt", size)).agg(F.count(F.lit(1)).alias("count"))
    return counts.select("sensor_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "count")


def run_late_rows(
    readings: DataFrame, out_path: str, checkpoint: str, window_ms: int = 10_000, delay_ms: int = 3000, available_now: bool = True
):
    """Record the rows a windowed aggregation drops as late.

    A micro-batch is judged against the watermark in force when it starts: the
    largest event time of all earlier batches minus the delay.  Each batch
    writes its late rows and its own largest event time; the high-water mark is
    read back from those records, so it survives a restart.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks_path = f"{out_path}/marks"
        try:
            marks = spark.read.schema("high long, batch_id long").parquet(marks_path)
            earlier = marks.where(F.col("batch_id") < batch_id).agg(F.max("high")).first()[0]
        except AnalysisException:
            # No batch has recorded a mark yet.
            earlier = None
        start = F.col("ts") - F.pmod(F.col("ts"), F.lit(window_ms))
        judged = batch.withColumn("window_start_ms", start)
        if earlier is not None:
            late = judged.where(F.col("window_start_ms") + window_ms <= F.lit(earlier - delay_ms))
        else:
            late = judged.where(F.lit(False))
        out = late.select(
            "seq", "sensor_id", "ts",
            F.timestamp_millis("window_start_ms").alias("window_start"),
            F.timestamp_millis(F.col("window_start_ms") + window_ms).alias("window_end"),
            F.lit(None if earlier is None else earlier - delay_ms).cast("long").alias("watermark"),
        )
        write_batch(out, batch_id, f"{out_path}/late")
        high = batch.agg(F.max("ts").alias("high"))
        write_batch(high.select(F.coalesce("high", F.lit(earlier)).cast("long").alias("high")), batch_id, marks_path)

    return run_batches(readings, handle, checkpoint, "append", available_now)


LATE_ROW_SCHEMA = "seq bigint, sensor_id string, ts bigint, window_start timestamp, window_end timestamp, watermark bigint, batch_id bigint"


def read_late_rows(spark: SparkSession, out_path: str) -> DataFrame:
    """The late rows recorded by ``run_late_rows`` (none when no batch had any)."""
    try:
        return spark.read.schema(LATE_ROW_SCHEMA).parquet(f"{out_path}/late").drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], LATE_ROW_SCHEMA).drop("batch_id")
