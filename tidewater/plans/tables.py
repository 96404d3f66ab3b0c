"""Table and SQL jobs: views, SELECT, DDL-declared tables, INSERT INTO, a
generated source, ingestion with a rejects table, and console previews.

Names registered in the session catalog carry a unique suffix so that jobs can
run side by side in one session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.scan import global_position
from tidewater.sinks.console import preview
from tidewater.session import scratch_dir
from tidewater.sources.lines import parse_readings, write_ingested
from tidewater.sources.tables import load, readings

READING_COLUMNS = "seq BIGINT, sensor_id STRING, ts BIGINT, vc INT"


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def temp_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with level above 5 named as a temporary view and read back by name."""
    name = _name("high_readings")
    readings(spark, data_dir).where(F.col("vc") > 5).createOrReplaceTempView(name)
    return spark.table(name)


def sql_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """A SELECT with a column list, an alias and a WHERE filter over a readings view."""
    view = _name("readings")
    readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT sensor_id AS id, ts, vc FROM {view} WHERE vc > 5")


def declare_table(spark: SparkSession, folder: str, columns: str = READING_COLUMNS, fmt: str = "parquet") -> str:
    """Declare a table by DDL with an explicit schema over a folder of data
    files; returns the table name.  Columns not declared are not read."""
    name = _name("declared")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} LOCATION '{folder}'")
    return name


def read_declared_table(spark: SparkSession, folder: str, columns: str = READING_COLUMNS, fmt: str = "parquet") -> DataFrame:
    """``SELECT *`` from a table declared over ``folder``."""
    return spark.sql(f"SELECT * FROM {declare_table(spark, folder, columns, fmt)}")


def create_sink_table(spark: SparkSession, columns: str, fmt: str = "parquet", prefix: str = "sink") -> str:
    """Create an empty sink table in a fresh folder; returns its name."""
    name = _name(prefix)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} LOCATION '{scratch_dir(spark, name)}'")
    return name


def insert_readings_above(spark: SparkSession, sink: str, source_view: str, level: int = 5) -> None:
    """Append the readings with ``vc > level`` to an existing sink table."""
    spark.sql(f"INSERT INTO {sink} SELECT seq, sensor_id, ts, vc FROM {source_view} WHERE vc > {int(level)}")


def insert_into(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append readings with level above 5 to a sink table with INSERT INTO and
    return the sink's contents."""
    view = _name("readings")
    readings(spark, data_dir).createOrReplaceTempView(view)
    sink = create_sink_table(spark, READING_COLUMNS)
    insert_readings_above(spark, sink, view, 5)
    return spark.table(sink)


# Generated readings: each column random in a range or a sequence, repeatable
# for a seed because the randomness is a hash of the row position.
GENERATED_READINGS_SQL = """
CREATE OR REPLACE TEMPORARY VIEW {name} AS
SELECT CAST(1 + pmod(xxhash64(pos, {seed}, 'id'), 10) AS INT) AS id,
       CAST(pos AS BIGINT) AS ts,
       CAST(1 + pmod(xxhash64(pos, {seed}, 'vc'), 100) AS INT) AS vc
FROM {positions}
"""


def generated_table_to_sink(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Declare a generated readings table (one row per readings row), keep
    ``id > 5`` through a named view, insert it into a sink table, return the sink."""
    positions = _name("positions")
    global_position(readings(spark, data_dir).select("seq"), "seq", "pos").createOrReplaceTempView(positions)
    source = _name("generated_readings")
    spark.sql(GENERATED_READINGS_SQL.format(name=source, seed=int(seed), positions=positions))
    filtered = _name("generated_high_ids")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {filtered} AS SELECT * FROM {source} WHERE id > 5")
    sink = create_sink_table(spark, "id INT, ts BIGINT, vc INT")
    spark.sql(f"INSERT INTO {sink} SELECT * FROM {filtered}")
    return spark.table(sink)


# Default label before each generated index: "data generated:" in Chinese,
# ending in a full-width colon.
SEQUENCE_LABEL = "数据生成："


def generate_sequence(spark: SparkSession, data_dir: str, label: str = SEQUENCE_LABEL) -> DataFrame:
    """One record per index 0..N-1, N the row count of readings: ``idx`` and the
    label followed by the index."""
    n = readings(spark, data_dir).count()
    return spark.range(n).select(F.col("id").alias("idx"), F.concat(F.lit(label), F.col("id").cast("string")).alias("message"))


def sequence_stream(spark: SparkSession, n: int, rows_per_second: int = 1, label: str = SEQUENCE_LABEL) -> DataFrame:
    """The same records as a rate-limited stream; it emits indexes below ``n``
    only, and the caller stops it once index n-1 has arrived."""
    stream = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return stream.where(F.col("value") < n).select(
        F.col("value").alias("idx"), F.concat(F.lit(label), F.col("value").cast("string")).alias("message")
    )


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw sensor lines; write good readings and rejected lines as two
    tables in one pass; return the good readings."""
    parsed = parse_readings(load(spark, data_dir, "sensor_lines"), "value")
    path = scratch_dir(spark, "ingest_readings")
    write_ingested(parsed, path, "line_id", "value")
    written = spark.read.schema("line_id bigint, id string, ts bigint, vc int, status string").parquet(path)
    return written.where("status = 'good'").drop("status")


def console_preview(spark: SparkSession, data_dir: str, label: str = "readings") -> DataFrame:
    """Readings with a label column, printing a short labelled preview to the console."""
    labelled = readings(spark, data_dir).select(F.lit(label).alias("label"), "*")
    preview(labelled.drop("label"), label, 10)
    return labelled


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file in ``folder`` as a ``value`` row, split on
    ``\\n`` only, so carriage returns and blank lines are kept as they are."""
    return spark.read.option("lineSep", "\n").text(folder)


def write_text_lines(df: DataFrame, folder: str, column: str = "value", files: int | None = None) -> None:
    """Write one column as UTF-8 text lines, one file per partition of ``df`` or spread over ``files`` files."""
    lines = df.select(column)
    (lines.repartition(files) if files else lines).write.option("lineSep", "\n").text(folder)
