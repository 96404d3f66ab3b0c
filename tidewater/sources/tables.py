"""Loading the sensor tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.session import prepare

# Declared schemas of the sensor tables, so streams and files need no inference.
SCHEMAS = {
    "readings": "seq bigint, sensor_id string, ts bigint, vc int, pt timestamp",
    "sensor_lines": "line_id bigint, received timestamp, value string",
    "word_lines": "line_id bigint, value string",
    "join_left": "seq bigint, key string, sec int",
    "join_right": "seq bigint, key string, sec int, payload int",
    "scores": "seq bigint, score double, weight int",
    "topic_records": (
        "topic string, partition int, offset bigint, timestamp timestamp, "
        "key binary, value binary, txn_state string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, ``<data_dir>/<name>.parquet``, as a batch DataFrame."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of its Parquet files.

    A table stored as a folder of part files is watched as that folder.  A table
    stored as a single file is read by watching ``data_dir`` for files with the
    table's file name, so no other table's files are picked up.
    """
    prepare(spark)
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def _is_single_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local:
        # Remote tables are folders of part files.
        return False
    return os.path.isfile(local)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "readings")


def as_records(df: DataFrame, schema: str) -> DataFrame:
    """The rows of ``df`` as records of ``schema`` (a DDL string), in its column
    order.  A column missing from ``df`` or of another type is an error raised
    here, before any row is produced; nothing is cast or filled in."""
    want = StructType.fromDDL(schema)
    have = {f.name: f.dataType for f in df.schema.fields}
    for field in want.fields:
        if field.name not in have:
            raise ValueError(f"record field {field.name!r} is not a column of the query")
        if have[field.name] != field.dataType:
            raise ValueError(f"record field {field.name!r} is {field.dataType.simpleString()}, the query gives {have[field.name].simpleString()}")
    return df.select(*[field.name for field in want.fields])
