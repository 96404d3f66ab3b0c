"""File outputs: hourly folders of text lines with bounded file sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.running import fold_count, fold_sum, run_folds
from tidewater.streaming.runner import write_batch

ONE_MIB = 1 << 20


def hour_bucket(arrival: str = "received") -> F.Column:
    """Arrival hour in UTC as ``yyyy-MM-dd HH``."""
    return F.date_format(F.col(arrival), "yyyy-MM-dd HH")


def file_numbers(lines: DataFrame, folder: str, order: str, text: str = "value", max_bytes: int = ONE_MIB) -> DataFrame:
    """Add ``file``: which file of its folder a line goes to, so that files are
    nearly full and none exceeds ``max_bytes`` unless a single line does.

    A file takes the lines that end within one stretch of the folder's running
    size.  A stretch leaves room for the line that begins before it; lines longer
    than that room get files of their own, with negative numbers.
    """
    room = max(max_bytes // 16, 1)
    size = F.octet_length(F.col(text)) + 1
    short = F.when(size <= room, size).otherwise(0).cast("long")
    sized = run_folds(lines, [folder], [order], [fold_sum("_end", short), fold_count("_nr", F.when(size > room, 1))])
    number = F.when(size > room, -F.col("_nr")).otherwise(F.ceil(F.col("_end") / max(max_bytes - room, 1)))
    return sized.withColumn("file", number.cast("long")).drop("_end", "_nr")


def write_hourly_batch(
    batch: DataFrame, batch_id: int, path: str, text: str = "value", arrival: str = "received", max_bytes: int = ONE_MIB, order: str = "line_id"
) -> None:
    """Write one micro-batch of lines into ``<path>/bucket=<hour>/file=<number>/batch_id=<id>/``.

    Files close when the batch ends (the trigger interval is the idle roll),
    hold at most ``max_bytes`` unless a single line is longer, and appear only
    once the batch commits; a replayed batch replaces its own files.  ``order``
    is a column of distinct whole numbers that says which line comes first.
    """
    lines = batch.select(hour_bucket(arrival).alias("bucket"), order, F.col(text).alias("value"))
    numbered = file_numbers(lines, "bucket", order, "value", max_bytes).select("bucket", "file", "value")
    write_batch(numbered.repartition("bucket", "file"), batch_id, path, "text", ["bucket", "file"], lineSep="\n")


def read_hourly_files(spark, path: str) -> DataFrame:
    """Lines read back with the hour folder they were found in."""
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    folder = F.regexp_extract(F.col("_metadata.file_path"), "bucket=([^/]+)/", 1)
    return files.select(F.url_decode(folder).alias("bucket"), "value")
