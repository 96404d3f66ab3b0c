"""Message-topic records: reading, decoding and committed-isolation filtering.

Records have the shape Spark's Kafka source produces (``topic, partition,
offset, timestamp, key, value`` with binary key and value).  The functions here
work on any DataFrame of that shape, so the same code serves a live topic and a
table of recorded topic data.  ``txn_state`` marks records of transactions on
recorded data; a live consumer gets the same effect from its isolation level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def decode_utf8(value: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    """The records of one topic."""
    return records.where(F.col("topic") == topic)


def committed_only(records: DataFrame, state: str = "txn_state") -> DataFrame:
    """Hide records of aborted or still-open transactions: keep records outside
    any transaction (null state) and committed ones."""
    return records.where(F.col(state).isNull() | (F.col(state) == "committed"))


def decoded_values(records: DataFrame) -> DataFrame:
    """``partition, offset, value`` with the value as a string."""
    return records.select("partition", "offset", decode_utf8(F.col("value")).alias("value"))


def relay_records(records: DataFrame) -> DataFrame:
    """What a relay writes for each source record: its position as a stable
    record id, and key and value unchanged."""
    return records.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value"
    )


def lines_as_records(lines: DataFrame, text: str = "value", order: str = "line_id") -> DataFrame:
    """Text lines as records with no key and the line's UTF-8 bytes as value, beside their place."""
    return lines.select(order, F.lit(None).cast("binary").alias("key"), F.encode(F.col(text), "UTF-8").alias("value"))


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest", committed: bool = False) -> DataFrame:
    """A live topic as a stream (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if committed:
        reader = reader.option("kafka.isolation.level", "read_committed")
    return reader.load()


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    """Writer options for publishing ``key``/``value`` records to a topic."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def publish_stream(records: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish a stream of ``key``/``value`` records to a topic, at least once
    (needs the Kafka connector on the classpath).  Progress is checkpointed, so a
    restarted job resends at most the records of its last unfinished batch."""
    writer = records.writeStream.format("kafka").option("checkpointLocation", checkpoint)
    for key, value in kafka_sink_options(servers, topic).items():
        writer = writer.option(key, value)
    return writer.start()
