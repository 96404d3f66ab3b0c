"""Ways to shard a table for output or for balanced processing.

Each function returns the rows with a ``shard`` column, already placed so that
partition ``i`` of the result holds exactly the rows of shard ``i``; writing the
result gives one output part per shard.  A shard too large for one task can be cut
into several ``parts``: partitions that follow each other and hold only its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import floor_mod, parse_integer


# Rows that one task handles well.
ROWS_PER_PART = 1 << 22


def parts_per_shard(df: DataFrame, n: int = 1) -> int:
    """How many parts each of ``n`` equal shards of ``df`` needs."""
    return max(1, -(-df.count() // (n * ROWS_PER_PART)))


def _placed(df: DataFrame, n: int, parts: int, by: str) -> DataFrame:
    """Put shard ``i`` into the ``parts`` partitions from ``i * parts`` on, dealt by the hash of a column."""
    if parts == 1:
        return df.repartitionById(n, "shard")
    part = F.col("shard") * parts + floor_mod(F.xxhash64(by), parts)
    return df.repartitionById(n * parts, part.cast("int"))


def shard_even(df: DataFrame, n: int) -> DataFrame:
    """Round-robin over ``n`` shards.  Spark deals each input split's rows in
    turn (sorted first, so a retried task deals them the same way)."""
    return df.repartition(n).withColumn("shard", F.spark_partition_id())


def shard_narrow(df: DataFrame, n: int) -> DataFrame:
    """Merge input splits into ``n`` shards without a shuffle: each shard takes
    a local subset of the splits, so rows stay on the executors that read them."""
    return df.coalesce(n).withColumn("shard", F.spark_partition_id())


def shard_random(df: DataFrame, n: int, seed: int, by: str = "seq") -> DataFrame:
    """A pseudo-random shard that depends only on ``by`` and ``seed``, so reruns
    and task retries agree; each shard gets about 1/n of the rows."""
    shard = floor_mod(F.xxhash64(F.col(by), F.lit(seed)), n).cast("int")
    return df.withColumn("shard", shard).repartitionById(n, "shard")


def shard_single(df: DataFrame) -> DataFrame:
    """Every row in shard 0, one output part.  Upstream work stays parallel;
    only the final exchange gathers the rows."""
    return df.withColumn("shard", F.lit(0)).repartition(1)


def shard_replicate(df: DataFrame, n: int, parts: int = 1, by: str = "seq") -> DataFrame:
    """Every row copied once into each of ``n`` shards (row count times n)."""
    return _placed(df.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))), n, parts, by)


def shard_custom(df: DataFrame, n: int, key: str = "sensor_id", parts: int = 1, by: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Shard by an integer key: ``key`` read strictly as a 32-bit integer, modulo
    ``n`` brought into ``0..n-1``.  Returns ``(placed, rejects)``; rows whose
    key does not read as an integer go to ``rejects``."""
    number = parse_integer(F.col(key), "int")
    parsed = df.withColumn("_key_number", number)
    numbered = (
        parsed.where(F.col("_key_number").isNotNull())
        .withColumn("shard", floor_mod(F.col("_key_number"), n).cast("int"))
        .drop("_key_number")
    )
    rejects = parsed.where(F.col("_key_number").isNull()).drop("_key_number")
    return _placed(numbered, n, parts, by), rejects
