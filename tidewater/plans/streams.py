"""Streaming jobs over the sensor tables, run as bounded ``availableNow`` runs.

Each job reads a table's file as a stream, runs the streaming query to a sink
with a checkpoint under the session's checkpoint folder, and returns what a
reader of the sink sees.  Run again with the same folders, a job resumes from
its checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import windows
from tidewater.session import prepare, scratch_dir
from tidewater.sinks import files as file_sinks
from tidewater.sinks import jdbc
from tidewater.sources import topics
from tidewater.sources.lines import parse_readings
from tidewater.sources.tables import as_records, load_stream, readings
from tidewater.streaming import carried, jobs
from tidewater.streaming.process import sensor_activity
from tidewater.streaming.runner import run_batches, run_to_files


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def jump_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts, with each sensor's previous level carried from one micro-batch to the next."""
    out, ckpt = _folders(spark, "jump_alerts_stream")
    carried.run_jump_alerts(load_stream(spark, data_dir, "readings"), out, ckpt)
    return carried.read_batches(spark, out, carried.JUMP_ALERTS)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept across micro-batches of a stream of lines."""
    out, ckpt = _folders(spark, "word_count_stream")
    jobs.run_word_count(load_stream(spark, data_dir, "word_lines"), out, ckpt)
    return jobs.read_word_counts(spark, out)


def join_interval_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-stream interval join with both inputs watermarked 10 minutes behind."""
    out, ckpt = _folders(spark, "join_interval_stream")
    joined = jobs.interval_join_query(load_stream(spark, data_dir, "join_left"), load_stream(spark, data_dir, "join_right"))
    run_to_files(joined, out, ckpt)
    return spark.read.parquet(out)


def window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor counts of 10 s event-time windows, emitted as windows close."""
    out, ckpt = _folders(spark, "window_counts_stream")
    run_to_files(jobs.window_counts_query(load_stream(spark, data_dir, "readings")), out, ckpt)
    return spark.read.parquet(out)


def window_top_n_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most frequent levels per sliding window, emitted as windows close."""
    out, ckpt = _folders(spark, "window_top_n_stream")
    run_to_files(windows.window_top_n(load_stream(spark, data_dir, "readings")), out, ckpt)
    return spark.read.parquet(out)


def late_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a streaming windowed aggregation drops as late under a 3 s watermark."""
    out, ckpt = _folders(spark, "late_rows_stream")
    jobs.run_late_rows(load_stream(spark, data_dir, "readings"), out, ckpt)
    return jobs.read_late_rows(spark, out)


def running_count_per_shard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per shard, carried from one micro-batch to the next."""
    out, ckpt = _folders(spark, "running_count_per_shard_stream")
    carried.run_shard_counts(load_stream(spark, data_dir, "readings"), out, ckpt)
    return carried.read_batches(spark, out, carried.SHARD_COUNTS)


def table_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readings stream given typed, renamed columns and queried by name."""
    prepare(spark)
    typed = load_stream(spark, data_dir, "readings").select(
        F.col("sensor_id").cast("string").alias("id"), F.col("ts").cast("long").alias("ts"), F.col("vc").cast("int").alias("vc")
    )
    view = f"water_sensor_stream_{abs(hash(data_dir)) % 10**8}"
    typed.createOrReplaceTempView(view)
    out, ckpt = _folders(spark, "table_from_stream")
    run_to_files(spark.sql(f"SELECT id, ts, vc FROM {view}"), out, ckpt)
    return spark.read.parquet(out)


READING_RECORD = "seq bigint, sensor_id string, ts bigint, vc int, pt timestamp"


def table_to_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """A SQL query over a streaming view turned back into typed records; a record
    type that does not fit is rejected before any row is produced."""
    prepare(spark)
    view = f"readings_stream_{abs(hash(data_dir)) % 10**8}"
    load_stream(spark, data_dir, "readings").createOrReplaceTempView(view)
    records = as_records(spark.sql(f"SELECT * FROM {view}"), READING_RECORD)
    out, ckpt = _folders(spark, "table_to_stream")
    run_to_files(records, out, ckpt)
    return spark.read.parquet(out)


def stream_table_to_jdbc(spark: SparkSession, data_dir: str, url: str, table: str = "water_sensor", properties: dict | None = None) -> DataFrame:
    """A readings stream as the view ``water_sensor(id, ts, vc)``, selected in
    SQL and appended to a database table; returns the rows the table received."""
    prepare(spark)
    stream = load_stream(spark, data_dir, "readings").select(F.col("sensor_id").alias("id"), "ts", "vc")
    view = "water_sensor"
    stream.createOrReplaceTempView(view)
    _out, ckpt = _folders(spark, "stream_table_to_jdbc")
    jdbc.stream_to_jdbc(spark.sql(f"SELECT * FROM {view}"), url, table, ckpt, properties, available_now=True)
    return jdbc.read_jdbc(spark, url, table, properties, split_by='"ts"')


def readings_to_jdbc(spark: SparkSession, data_dir: str, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Parse incoming sensor lines and append the good readings to a database
    table in batches of 100 rows, each batch retried up to 3 times; returns the
    table's contents."""
    prepare(spark)
    parsed = parse_readings(load_stream(spark, data_dir, "sensor_lines"), "value").where("good").select("id", "ts", "vc")
    _out, ckpt = _folders(spark, "readings_to_jdbc")
    jdbc.stream_to_jdbc(parsed, url, table, ckpt, properties, batch_size=100, retries=3, available_now=True)
    return jdbc.read_jdbc(spark, url, table, properties, split_by='"ts"')


def generated_content_to_jdbc(spark: SparkSession, data_dir: str, url: str, table: str = "content_sink", properties: dict | None = None) -> DataFrame:
    """Declare a generated source (decimal strings 1..R, R the readings count)
    and a database sink by DDL, then INSERT INTO the sink; returns its contents."""
    prepare(spark)
    n = readings(spark, data_dir).count()
    suffix = abs(hash((data_dir, table, url))) % 10**8
    source, sink = f"generated_content_{suffix}", f"content_sink_{suffix}"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {source} AS SELECT CAST(id AS STRING) AS content FROM range(1, {n + 1})")
    quoted = {k: str(v).replace("\\", "\\\\").replace("'", "\\'") for k, v in {"url": url, "dbtable": table, **(properties or {})}.items()}
    opts = ", ".join(f"{k} '{v}'" for k, v in quoted.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {sink} USING org.apache.spark.sql.jdbc OPTIONS ({opts})")
    spark.sql(f"INSERT INTO {sink} SELECT content FROM {source}")
    return jdbc.read_jdbc(spark, url, table, properties, split_by='CAST("content" AS BIGINT)')


def lines_to_hourly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incoming lines into one folder per arrival hour, files of at most
    1 MiB, finalised per micro-batch; returns the lines read back with their folder."""
    out, ckpt = _folders(spark, "lines_to_hourly_files")
    lines = load_stream(spark, data_dir, "sensor_lines")
    run_batches(lines, lambda b, i: file_sinks.write_hourly_batch(b, i, out), ckpt)
    return file_sinks.read_hourly_files(spark, out)


def read_topic(spark: SparkSession, data_dir: str, topic: str = "water-levels") -> DataFrame:
    """A topic read from the earliest offsets with default isolation, values decoded to strings."""
    out, ckpt = _folders(spark, "read_topic")
    records = topics.topic_records(load_stream(spark, data_dir, "topic_records"), topic)
    run_to_files(topics.decoded_values(records), out, ckpt)
    return spark.read.parquet(out)


def read_topic_committed(spark: SparkSession, data_dir: str, topic: str = "water-levels") -> DataFrame:
    """A topic read with committed isolation: aborted and open transactions hidden."""
    out, ckpt = _folders(spark, "read_topic_committed")
    records = topics.committed_only(topics.topic_records(load_stream(spark, data_dir, "topic_records"), topic))
    run_to_files(topics.decoded_values(records), out, ckpt)
    return spark.read.parquet(out)


def relay_topic_exactly_once(spark: SparkSession, data_dir: str, topic: str = "water-levels") -> DataFrame:
    """Copy a topic's committed records, each with its source position as a
    stable id, to a target that readers see exactly once across restarts."""
    out, ckpt = _folders(spark, "relay_topic_exactly_once")
    records = topics.committed_only(topics.topic_records(load_stream(spark, data_dir, "topic_records"), topic))
    run_to_files(topics.relay_records(records), out, ckpt)
    return spark.read.parquet(out)


def lines_to_topic(spark: SparkSession, data_dir: str, topic: str = "sensor-lines") -> DataFrame:
    """Publish lines as key-less UTF-8 records to ``topic`` and read it back as strings.

    The topic is a log of files in the session's checkpoint folder, with the
    partitions and offsets that a message broker would give it.
    """
    log, ckpt = _folders(spark, "lines_to_topic")
    carried.publish_to_log(topics.lines_as_records(load_stream(spark, data_dir, "sensor_lines")), "line_id", log, topic, ckpt)
    return carried.read_topic_log(spark, log, topic).select(topics.decode_utf8(F.col("value")).alias("value"))


def keyed_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor user logic with keyed state and an event-time timer: counts,
    last level, and an alert once a sensor has been silent for 5 s of event time."""
    out, ckpt = _folders(spark, "keyed_process")
    run_to_files(sensor_activity(load_stream(spark, data_dir, "readings")), out, ckpt)
    return spark.read.parquet(out)
