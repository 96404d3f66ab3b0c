"""Stream jobs that run a batch operator on each micro-batch and carry a small table over to the next.

State kept by key hands each key's rows to one task, which a hot key overloads, and
offers no order over all keys.  Here a micro-batch is an ordinary table: what earlier
rows left behind (the last level of a sensor, the largest values so far, pending
timers) joins it as a few rows more, and the batch operators cut hot keys into blocks
as they always do.

What is carried is written beside the checkpoint, a folder per micro-batch.  A batch
that runs again after a failure reads what the batch before it left and replaces its
own output, so a restart neither loses nor repeats rows.  Only the last two folders
are read again; older ones may be removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.changelog import weighted_average_revisions
from tidewater.operators.ranking import ranking_changes, top_k_ranked
from tidewater.operators.running import fold_last_non_null_before, run_folds, running_count
from tidewater.operators.words import running_word_count, word_count
from tidewater.sources.lines import parse_readings
from tidewater.streaming.runner import run_batches, write_batch


class Snapshots:
    """A table that each micro-batch replaces, kept under a checkpoint folder."""

    def __init__(self, checkpoint: str, name: str, schema: str):
        self.path, self.schema = f"{checkpoint}/carried/{name}", schema

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the micro-batch before this one left; empty for the first."""
        if not batch_id:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/{batch_id - 1}")

    def write(self, carried: DataFrame, batch_id: int) -> None:
        carried.write.mode("overwrite").parquet(f"{self.path}/{batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that all micro-batches wrote to ``path``; none before the first."""
    try:
        return spark.read.schema(schema).parquet(path).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)


@contextmanager
def _kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Rows that several jobs of a micro-batch read, worked out once."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _lowest(batch: DataFrame, order: str) -> int | None:
    """The first place of a micro-batch; carried rows go just before it."""
    return batch.agg(F.min(order)).first()[0]


# --- the largest values over all keys -----------------------------------------------------

RANKING_CHANGES = "seq bigint, rank int, value int"


def run_top_k_ranked(readings: DataFrame, out_path: str, checkpoint: str, k: int = 2, available_now: bool = True):
    """Keep the ``k`` largest levels of a stream over all sensors and write the
    ranking each time a reading changes it (``seq``, ``rank``, ``value``)."""
    largest = Snapshots(checkpoint, "largest", "value int, rank int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = largest.before(spark, batch_id)
        # Only a level above the last rank changes a full ranking; mostly none is.
        last = earlier.where(F.col("rank") == k).first()
        levels = batch.select("seq", F.col("vc").alias("value")).where(F.col("vc").isNotNull() if last is None else F.col("vc") > last.value)
        low, high, count = levels.agg(F.min("seq"), F.max("seq"), F.count("*")).first()
        ranks = earlier
        if low is not None:
            # The earlier ranking goes just before the first of these levels.
            levels = levels.unionByName(earlier.select((F.lit(low) - F.col("rank")).alias("seq"), "value"))
            changes = ranking_changes(levels, "value", "seq", k, bounds=(low - k, high, count + k))
            write_batch(changes.where(F.col("seq") >= F.lit(low)), batch_id, out_path)
            # The value at a rank never falls, so its largest one is the latest.
            written = read_batches(spark, f"{out_path}/batch_id={batch_id}", RANKING_CHANGES)
            ranks = written.select("value", "rank").unionByName(earlier).groupBy("rank").agg(F.max("value").alias("value"))
        largest.write(top_k_ranked(ranks, "value", k), batch_id)

    # Each job of a micro-batch reads all columns that the stream has.
    return run_batches(readings.select("seq", "vc"), handle, checkpoint, "append", available_now)


# --- change feed of a weighted average -----------------------------------------------------

AVERAGE_CHANGES = "seq bigint, op string, avg double"


def run_weighted_average_changes(scores: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Keep the weighted average of a stream of scores and write its change feed:
    ``+I`` for the first result, then ``-U`` and ``+U`` for each row that changes it."""
    sums = Snapshots(checkpoint, "sums", "total decimal(38,12), weight bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = sums.before(batch.sparkSession, batch_id)
        changes, through = weighted_average_revisions(batch, earlier)
        sums.write(through, batch_id)
        write_batch(changes, batch_id, out_path)

    return run_batches(scores, handle, checkpoint, "append", available_now)


# --- one timer for each reading ------------------------------------------------------------

TIMER_FIRINGS = "sensor_id string, fire_ts bigint, fired_at timestamp"


def run_event_timers(readings: DataFrame, out_path: str, checkpoint: str, delay_ms: int = 5000, watermark_delay_ms: int = 3000, available_now: bool = True):
    """Each reading sets a timer for its sensor ``delay_ms`` after its event time.

    After each micro-batch the watermark is the largest event time so far less
    ``watermark_delay_ms`` and 1 ms; every pending timer it has reached fires, equal
    ones once, and is written with ``fired_at``, the latest arrival in that
    micro-batch.  A timer set behind the watermark fires after its own micro-batch.
    """
    pending = Snapshots(checkpoint, "pending", "sensor_id string, fire_ts bigint")
    latest = Snapshots(checkpoint, "latest", "ts bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now, earlier = batch.agg(F.max("ts").alias("ts"), F.max("pt").alias("pt")).first(), latest.before(spark, batch_id).first()
        high = max((row.ts for row in (now, earlier) if row and row.ts is not None), default=None)
        latest.write(spark.range(0, 1, 1, 1).select(F.lit(high).cast("bigint").alias("ts")), batch_id)
        timers = batch.select("sensor_id", (F.col("ts") + delay_ms).alias("fire_ts")).union(pending.before(spark, batch_id)).distinct()
        reached = F.col("fire_ts") <= F.lit(None if high is None else high - watermark_delay_ms - 1).cast("bigint")
        pending.write(timers.where(~F.coalesce(reached, F.lit(False))), batch_id)
        write_batch(timers.where(reached).withColumn("fired_at", F.lit(now.pt)), batch_id, out_path)

    # Each job of a micro-batch reads all columns that the stream has.
    return run_batches(readings.select("sensor_id", "ts", "pt"), handle, checkpoint, "append", available_now)


# --- jumps of a level ----------------------------------------------------------------------


def level_jumps(batch: DataFrame, earlier: DataFrame, key: str, order: str, value: str, threshold: int = 10, initial: int = 0) -> tuple[DataFrame, DataFrame]:
    """Rows of a micro-batch whose value is more than ``threshold`` away from the
    key's previous one, with ``previous``; and the last value of every key.

    ``earlier`` has the columns ``key`` and ``value``, the last value of each key
    before this micro-batch.  Rows without a value are skipped.
    """
    low = _lowest(batch, order)
    rows = batch.where(F.col(value).isNotNull()).unionByName(earlier.withColumn(order, F.lit(low).cast("bigint") - 1), allowMissingColumns=True)
    previous = F.coalesce("_previous", F.lit(initial))
    jumps = run_folds(rows, [key], [order], [fold_last_non_null_before("_previous", F.col(value), order)]).withColumn("previous", previous)
    far = F.abs(F.col(value).cast("bigint") - F.col("previous").cast("bigint")) > threshold
    last = rows.groupBy(key).agg(F.max_by(value, order).alias(value))
    return jumps.where(far & (F.col(order) >= F.lit(low))).drop("_previous"), last


JUMP_ALERTS = "seq bigint, sensor_id string, vc int, previous int"


def run_jump_alerts(readings: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Write an alert for each reading whose level is more than 10 away from its sensor's previous one."""
    levels = Snapshots(checkpoint, "levels", "sensor_id string, vc int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        jumps, last = level_jumps(batch.select("seq", "sensor_id", "vc"), levels.before(batch.sparkSession, batch_id), "sensor_id", "seq", "vc")
        levels.write(last, batch_id)
        write_batch(jumps.select("seq", "sensor_id", "vc", "previous"), batch_id, out_path)

    return run_batches(readings, handle, checkpoint, "append", available_now)


# --- running counts per shard --------------------------------------------------------------

SHARD_COUNTS = "seq bigint, shard int, count bigint"


def run_shard_counts(readings: DataFrame, out_path: str, checkpoint: str, shards: int = 4, available_now: bool = True):
    """For each reading, how many its shard (``seq`` modulo ``shards``) has had so far."""
    counts = Snapshots(checkpoint, "counts", "shard int, earlier bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = counts.before(batch.sparkSession, batch_id)
        rows = batch.select("seq", F.pmod("seq", F.lit(shards)).cast("int").alias("shard"))
        counts.write(rows.groupBy("shard").agg(F.count("*").alias("earlier")).union(earlier).groupBy("shard").agg(F.sum("earlier").alias("earlier")), batch_id)
        counted = running_count(rows, ["shard"], ["seq"]).join(F.broadcast(earlier), "shard", "left")  # a row per shard
        write_batch(counted.select("seq", "shard", (F.col("count") + F.coalesce("earlier", F.lit(0))).alias("count")), batch_id, out_path)

    return run_batches(readings, handle, checkpoint, "append", available_now)


# --- running counts per word ---------------------------------------------------------------

WORD_OCCURRENCES = "line_id bigint, pos int, word string, count bigint"


def run_running_word_count(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """For each word occurrence of a stream of lines, how often the word has occurred so far."""
    counts = Snapshots(checkpoint, "words", "word string, earlier bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = counts.before(batch.sparkSession, batch_id)
        now = word_count(batch).select("word", F.col("count").alias("earlier"))
        counts.write(now.union(earlier).groupBy("word").agg(F.sum("earlier").alias("earlier")), batch_id)
        counted = running_word_count(batch).join(earlier, "word", "left")
        write_batch(counted.select("line_id", "pos", "word", (F.col("count") + F.coalesce("earlier", F.lit(0))).alias("count")), batch_id, out_path)

    return run_batches(lines, handle, checkpoint, "append", available_now)


# --- a log of topics -----------------------------------------------------------------------

TOPIC_RECORDS = "partition int, offset bigint, key binary, value binary"


def _topic_path(log_path: str, topic: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9._-]{1,249}", topic) or topic in (".", ".."):
        raise ValueError(f"{topic!r} is no topic name: use letters, digits, '.', '_' and '-'")
    return f"{log_path}/{topic}"


class TopicLog:
    """A topic kept as files: records in partitions, each with offsets from 0 upwards.

    Records with a key go to the partition that the key's hash names, so those of a
    key stay in order; records without one are dealt out by their place in the stream.
    """

    def __init__(self, log_path: str, topic: str, checkpoint: str, partitions: int = 4):
        self.path, self.partitions = _topic_path(log_path, topic), partitions
        self.ends = Snapshots(checkpoint, f"offsets-{topic}", "partition int, next bigint")

    def append(self, records: DataFrame, order: str, batch_id: int) -> None:
        """Add the records of one micro-batch (``key``, ``value``) in the order of a column."""
        with _kept(records):
            self._append(records, order, batch_id)

    def _append(self, records: DataFrame, order: str, batch_id: int) -> None:
        earlier = self.ends.before(records.sparkSession, batch_id)
        dealt: Column = F.when(F.col("key").isNull(), F.col(order)).otherwise(F.xxhash64("key"))
        placed = records.withColumn("partition", F.pmod(dealt, F.lit(self.partitions)).cast("int"))
        ends = placed.groupBy("partition").agg(F.count("*").alias("next")).union(earlier).groupBy("partition").agg(F.sum("next").alias("next"))
        self.ends.write(ends, batch_id)
        counted = running_count(placed, ["partition"], [order]).join(F.broadcast(earlier), "partition", "left")  # a row per partition
        offset = F.col("count") - 1 + F.coalesce("next", F.lit(0))
        write_batch(counted.select("partition", offset.alias("offset"), "key", "value"), batch_id, self.path)


def publish_to_log(records: DataFrame, order: str, log_path: str, topic: str, checkpoint: str, available_now: bool = True):
    """Append a stream of records (``key``, ``value``) to a topic of a log."""
    log = TopicLog(log_path, topic, checkpoint)
    return run_batches(records, lambda batch, batch_id: log.append(batch, order, batch_id), checkpoint, "append", available_now)


def run_alerts_to_topic(lines: DataFrame, log_path: str, topic: str, rejects_path: str, checkpoint: str, available_now: bool = True):
    """Parse a stream of sensor lines and append each jump of a level to a topic.

    The record's key is the sensor id, its value ``id,ts,vc,previous``.  Lines that
    don't parse go to ``rejects_path`` with their ``line_id``.
    """
    levels, log = Snapshots(checkpoint, "levels", "id string, vc int"), TopicLog(log_path, topic, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _kept(parse_readings(batch.select("line_id", "value"))) as parsed:
            publish(parsed, batch, batch_id)

    def publish(parsed: DataFrame, batch: DataFrame, batch_id: int) -> None:
        jumps, last = level_jumps(parsed.where("good").select("line_id", "id", "ts", "vc"), levels.before(batch.sparkSession, batch_id), "id", "line_id", "vc")
        levels.write(last, batch_id)
        write_batch(parsed.where("NOT good").select("line_id", "value"), batch_id, rejects_path)
        record = F.concat_ws(",", "id", "ts", "vc", "previous")
        log.append(jumps.select("line_id", F.encode("id", "UTF-8").alias("key"), F.encode(record, "UTF-8").alias("value")), "line_id", batch_id)

    return run_batches(lines, handle, checkpoint, "append", available_now)


def read_topic_log(spark: SparkSession, log_path: str, topic: str) -> DataFrame:
    """All records of a topic from its earliest offset."""
    return read_batches(spark, _topic_path(log_path, topic), TOPIC_RECORDS)
