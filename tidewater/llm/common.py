"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_dir

# A filter of ids takes 8 bits for each id, in rows of 64 bits, and this many rows at most.
_FILTER_ROWS = 1 << 19


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder of ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage with files that every executor can read, so an
    executor lost later costs only its running tasks.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def split_by_ids(rows: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` is surely not in the one column of ``ids``, and the others.

    About one in nine of the rows without a match is among the others, more where
    ``ids`` are very many, so only an exact join of the others decides.  The ids are
    told to all tasks by bits, at most 4 MB for any input.  Rows with long texts
    then need not be moved to find out that they have no match.
    """
    n_rows = max(16, min(ids.count() // 8, _FILTER_ROWS))

    def bit(value: Column) -> Column:
        return F.pmod(F.xxhash64(value.cast(rows.schema[key].dataType)), F.lit(64 * n_rows))

    at = ids.select(bit(F.col(ids.columns[0])).alias("bit"))
    bits = at.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits"))
    # Whole rows travel as one value, so their columns may have any names.
    whole = rows.select(F.struct("*").alias("row"), bit(F.col(key)).alias("bit"))
    marked = whole.join(F.broadcast(bits), F.shiftright("bit", 6) == F.col("at"), "left")
    possible = F.coalesce(F.getbit("bits", F.col("bit").bitwiseAND(63).cast("int")) == 1, F.lit(False))
    return marked.where(~possible).select("row.*"), marked.where(possible).select("row.*")


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` in each.

    A row is never cut: one longer than the limit makes a slice of its own.
    """
    for batch in batches:
        values = batch.column(column)
        lengths = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
        start = size = 0
        for row, length in enumerate(lengths):
            if size and size + length > max_bytes:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this context, jobs send tables to Python ``rows`` rows at a time; for tables with very large rows."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)
